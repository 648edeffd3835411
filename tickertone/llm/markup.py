"""Column expressions that extract the text and declared language from HTML pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each alternative can also terminate at end of input, so unclosed elements do not cause backtracking.
CODE_AND_COMMENTS = r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s>]).*?(?:</\1\s*>|\z)"
# A boilerplate element matches only if it has its own closing tag, and may nest the same tag one level deep.
# Matching fails on deeper nesting, which keeps it linear on pages with many unclosed elements.
UP_TO_SAME_NAME = r"(?:[^<]++|<(?!/?\1[\s>]))*+"
BOILERPLATE_ELEMENTS = (
    rf"(?i)<(nav|footer|aside)(?=[\s>]){UP_TO_SAME_NAME}"
    rf"(?:<\1{UP_TO_SAME_NAME}</\1\s*>{UP_TO_SAME_NAME})*+</\1\s*>"
)
TAGS_AND_ENTITIES = r"<[a-zA-Z/!?][^<>]*+>|&#?\w++;"
ROOT_LANGUAGE = (
    r"""(?i)<html(?=\s)[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
META_LANGUAGE = (
    r"""(?i)<meta(?=[^<>]*http-equiv\s*=\s*["']?content-language)"""
    r"""[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)


def extract_page_text(html: Column | str) -> Column:
    """Extract page text, stripping markup, scripts, menus and footers, which are poor signals of its language.

    For an unclosed ``nav``, ``aside`` or ``footer``, only the tag is removed, so the rest of the page is preserved.
    """
    visible_html = F.regexp_replace(html, CODE_AND_COMMENTS, " ")
    return F.regexp_replace(
        F.regexp_replace(visible_html, BOILERPLATE_ELEMENTS, " "),
        TAGS_AND_ENTITIES,
        " ",
    )


def declared_language(html: Column | str) -> Column:
    """Return the root element's primary language code, falling back to a Content-Language meta tag, then null."""
    codes = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in (ROOT_LANGUAGE, META_LANGUAGE)
    ]
    return F.lower(F.coalesce(*codes))
