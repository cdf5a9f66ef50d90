"""What remains of posts and landed pages after one user is erased from them."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.sources import bronze

MASK = "@user"


def _any_of(handles: Sequence[str]) -> str:
    return "|".join(re.escape(handle) for handle in sorted(handles))


def _mention(handles: Sequence[str]) -> str:
    """Pattern of '@' and one of ``handles`` as a whole word; without handles, one that nothing matches."""
    return f"(?i)@(?:{_any_of(handles)})(?![A-Za-z0-9_])" if handles else r"(?!)"


def _masked(text: Column, handles: Sequence[str]) -> Column:
    return F.regexp_replace(text, _mention(handles), MASK)


def _holds(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def traces(author: Column, answered: Column, text: Column, user_id: str, handles: Sequence[str]) -> Column:
    """Whether a post is by the user, answers them or mentions one of their handles."""
    return _holds(author == user_id) | _holds(answered == user_id) | _holds(text.rlike(_mention(handles)))


def posts_with_traces(posts: DataFrame, user_id: str, handles: Sequence[str]) -> DataFrame:
    """The post rows that erasing the user changes or removes."""
    return posts.where(traces(F.col("author_id"), F.col("in_reply_to_user_id"), F.col("text"), user_id, handles))


def posts_without_user(posts: DataFrame, user_id: str, handles: Sequence[str]) -> DataFrame:
    """``posts`` without the user's own; others no longer name the user they answer, nor their handles.

    Threads stay whole: a conversation keeps its id when its first post is gone.
    """
    others = posts.where(~F.col("author_id").eqNullSafe(user_id))
    return others.withColumns({
        "in_reply_to_user_id": F.nullif("in_reply_to_user_id", F.lit(user_id)),
        "text": _masked(F.col("text"), handles),
    })


def names_user(body: Column, user_id: str, handles: Sequence[str]) -> Column:
    """Whether raw text holds the user's id or one of their handles as a whole word."""
    words = _any_of([user_id, *handles])
    return _holds(body.rlike(f"(?i)(?<![A-Za-z0-9_])(?:{words})(?![A-Za-z0-9_])"))


def may_name_user(text: Column, user_id: str, handles: Sequence[str]) -> Column:
    """Whether JSON text can hold the user's id or a handle, in any spelling: true for all text that does, and for some more."""
    words = [user_id, *handles]
    if not all(re.fullmatch("[A-Za-z0-9_]+", word) for word in words):
        return F.lit(True)
    # JSON writes these characters as they are or with \\u escapes.
    return text.rlike(rf"(?i){_any_of(words)}|\\u")


def _text_at(value: Column, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "string")


def _edited_elements(elements: Column, keep, edit) -> Column:
    """A variant array without the elements that fail ``keep``, the others with ``edit`` applied to their fields."""

    def edited(element: Column) -> Column:
        fields = F.try_variant_get(element, "$", "map<string,variant>")
        return F.coalesce(F.to_variant_object(edit(fields)), element)

    found = F.try_variant_get(elements, "$", "array<variant>")
    return F.coalesce(F.to_variant_object(F.transform(F.filter(found, keep), edited)), elements)


def lines_without_user(lines: DataFrame, user_id: str, handles: Sequence[str]) -> DataFrame:
    """Landed lines with a column ``erased``: whether the user was in them; if so ``body`` is without them.

    Pages lose the user's posts and profile and keep every other field, those beyond the fixed schema
    too. A line that cannot be read as one page, such as a cut-off one, cannot be edited safely: it becomes empty
    if it names the user. All other lines stay as they are, character for character.
    """
    is_user = lambda value, path: _holds(_text_at(value, path) == user_id)

    def post(fields: Column) -> Column:
        left = F.map_filter(fields, lambda k, v: ~((k == "in_reply_to_user_id") & is_user(v, "$")))
        return F.transform_values(
            left, lambda k, v: F.when(k == "text", F.coalesce(_masked(_text_at(v), handles).cast("variant"), v)).otherwise(v)
        )

    posts = lambda v: _edited_elements(v, lambda e: ~is_user(e, "$.author_id"), post)
    profiles = lambda v: _edited_elements(v, lambda e: ~is_user(e, "$.id"), lambda fields: fields)
    included = lambda v: F.coalesce(
        F.to_variant_object(
            F.transform_values(
                F.try_variant_get(v, "$", "map<string,variant>"), lambda k, u: F.when(k == "users", profiles(u)).otherwise(u)
            )
        ),
        v,
    )
    top = F.try_variant_get(F.col("_doc"), "$", "map<string,variant>")
    page = F.transform_values(top, lambda k, v: F.when(k == "data", posts(v)).when(k == "includes", included(v)).otherwise(v))
    in_page = _holds(
        F.exists("page.data", lambda p: traces(p["author_id"], p["in_reply_to_user_id"], p["text"], user_id, handles))
    ) | _holds(F.exists("page.includes.users", lambda u: _holds(u["id"] == user_id)))
    readable = (F.col("status") == bronze.PAGE_STATUS) & F.col("_doc").isNotNull()
    erased = F.when(readable, in_page).otherwise(names_user(F.col("body"), user_id, handles))
    body = F.when(~F.col("erased"), F.col("body")).when(readable, F.to_json(page)).otherwise("")
    return bronze.parse_lines(lines).withColumn("erased", erased).withColumn("body", body).select(*lines.columns, "erased")
