"""Text rules for post bodies: hashtags and handle mentions.

Both are regular expressions evaluated by Spark, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlake.sources.tables import as_column

# A hashtag: '#' at the start of the text or after a character that is not an ASCII
# letter, digit or underscore, followed by one or more of those characters.
_HASHTAG = r"(?<![A-Za-z0-9_])#([A-Za-z0-9_]+)"

# A mention candidate: '@' followed by the longest run of ASCII letters, digits and
# underscores. A handle is mentioned when a candidate equals it, ignoring ASCII case.
_MENTION = r"@([A-Za-z0-9_]+)"


def hashtags(text: Column | str = "text") -> Column:
    """Distinct lower-cased hashtags of a text, without the '#'; empty for null text."""
    tags = F.regexp_extract_all(F.coalesce(as_column(text), F.lit("")), F.lit(_HASHTAG), 1)
    return F.array_distinct(F.transform(tags, F.lower))


def mentions(text: Column | str = "text") -> Column:
    """Distinct lower-cased mention candidates of a text, without the '@'."""
    found = F.regexp_extract_all(F.coalesce(as_column(text), F.lit("")), F.lit(_MENTION), 1)
    return F.array_distinct(F.transform(found, F.lower))
