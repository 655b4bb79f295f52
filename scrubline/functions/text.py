"""Text expressions for label columns.

Python's ``str.strip`` removes every Unicode white-space character plus the
four information separators U+001C..U+001F, and ``str.title`` starts a new
word after any character without case. Spark's ``trim`` removes only spaces
and ``initcap`` starts words only after a space, so both are rebuilt here
from regular expressions that run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.numeric import col

# Leading or trailing Unicode white space, plus U+001C..U+001F.
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# An uncased character other than the space (digit, punctuation, other white space, ...). A-Z and a-z
# stand first because looking up the class of a character takes longer.
UNCASED = r"([^A-Za-z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase} ])"

# Words of letters that have case, with spaces between them, as most labels are.
CASED = r"[A-Za-z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]++"
PLAIN_WORDS = rf"^{CASED}(?: ++{CASED})*+\z"

# Printable ASCII text in which each run of letters is a capital followed by small letters.
TITLED = r"^(?:[A-Z][a-z]*+(?![A-Z])|[ -@\[-`{-~]++)*+\z"


def strip_unicode(c: Column | str) -> Column:
    return F.regexp_replace(col(c), STRIP_PATTERN, "")


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the value or follows an uncased
    character, lower-case every other letter.

    ``initcap`` starts words only after a space, so a space is first
    inserted after every other uncased character, ``initcap`` runs, and
    exactly those inserted spaces are removed again (each uncased
    character loses the one space that follows it). Both patterns are
    literals, compiled once per task, and the whole expression is
    code-generated.
    """
    spaced = F.regexp_replace(col(c), UNCASED, "$1 ")
    return F.regexp_replace(F.initcap(spaced), UNCASED + " ", "$1")


def standardise_label(c: Column | str) -> Column:
    """Strip, title-case, then turn the text ``None`` into null.

    A label that is right already stays as it is. Plain words have nothing but spaces to strip and
    nothing to split, so one match replaces three.
    """
    text = F.trim(col(c).cast("string"))
    label = F.when(text.rlike(TITLED), text).when(text.rlike(PLAIN_WORDS), F.initcap(text)).otherwise(title_case(strip_unicode(text)))
    return F.nullif(label, F.lit("None"))
