"""Channel links in message text.

A link is ``t.me/`` in any case, at the start of the text or after a character that
is not a letter, digit, ``_``, ``.`` or ``-``, followed by the longest run of ASCII
letters, digits and ``_``.  The linked name is that run lower-cased.  So
``https://t.me/Chan_X/12`` names ``chan_x``; ``t.me/+abc``, ``@name`` and
``shortcut.me/abc`` name nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression; group 1 is the linked name.  The check on the character
# before the link runs only after a "t" matched, which keeps the scan fast.
LINK_PATTERN = r"[tT](?<![\p{L}\p{N}_.\-][tT])\.[mM][eE]/([A-Za-z0-9_]+)"

# Public usernames: a letter, then 4 to 31 letters, digits or underscores.
VALID_USERNAME = r"^[a-z][a-z0-9_]{4,31}$"


def linked_names(text: Column) -> Column:
    """Distinct lower-cased names linked in ``text``, as an array (empty for null)."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LINK_PATTERN), 1)
    return F.array_distinct(F.transform(found, lambda n: F.lower(n)))


def is_valid_username(name: Column) -> Column:
    return name.rlike(VALID_USERNAME)
