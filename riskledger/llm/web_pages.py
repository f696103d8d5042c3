"""Column expressions that extract language identification signals from raw web pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

# Comments, code and site boilerplate, which are often in a different language from the page content.
BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
)
TAG_OR_ENTITY_PATTERN = r"<[A-Za-z/!?][^<>]*>|&#?\w{1,10};"
LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?([\w-]+)""",
)
HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)


def extract_page_fields(pages: DataFrame) -> DataFrame:
    """Add the visible ``text`` and ``declared`` language of ``html``, and the ``host`` of ``url``.

    Existing columns with those names are overwritten. Values that can't be extracted are null.
    """
    return pages.withColumns(
        {
            "text": regexp_replace(
                regexp_replace("html", BOILERPLATE_PATTERN, " "),
                TAG_OR_ENTITY_PATTERN,
                " ",
            ),
            "declared": coalesce(
                *(
                    _extract_first_group("html", pattern)
                    for pattern in LANGUAGE_DECLARATION_PATTERNS
                )
            ),
            "host": lower(_extract_first_group("url", HOST_PATTERN)),
        }
    )


def parse_language_code(tag: Column | str) -> Column:
    """Return the lowercase primary language subtag of a tag such as ``en-GB``, or null if it has none."""
    return lower(_extract_first_group(tag, r"^\s*([A-Za-z]{2,3})(?:[-_\s]|$)"))


def _extract_first_group(text: Column | str, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
