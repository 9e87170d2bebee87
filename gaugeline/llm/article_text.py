"""Article text extraction and text fingerprinting, using only native Spark expressions."""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    substr,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

from gaugeline.llm.html_lines import BLOCK_TAGS, BOILERPLATE_TAGS

_TAG_END = r"""(?=[\s/>])(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\z)"""
_INVISIBLE_TAGS = "script|style|title|textarea|noscript|template|iframe"
# Spark map lookups are linear scans, so the most common entities come first.
_NAMED_ENTITIES = {
    name: html5[name] for name in ("amp;", "quot;", "lt;", "gt;", "nbsp;", *html5)
}
# HTML interprets numeric entities in the C1 range as Windows-1252 characters.
_C1_REPLACEMENTS = {code: unescape(f"&#{code};") for code in range(0x80, 0xA0)}


def _element_pattern(tags: str) -> str:
    """Build a regex matching elements with any of these tags. Group 2 captures their content."""
    return rf"(?is)<({tags}){_TAG_END}(.*?)(?:</\1\s*>|\z)"


def _map_lookup(mapping: dict, key: Column) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string, string>"), key
    )


def _resolve_entity(entity: Column) -> Column:
    """Decode an HTML entity such as ``amp;``, ``#38;`` or ``#x26;``, or return null if unknown."""
    decimal = regexp_extract(entity, "^#([0-9]+);", 1)
    hexadecimal = conv(regexp_extract(entity, "(?i)^#x0*([0-9a-f]{1,6});", 1), 16, 10)
    code_point = coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    numeric = when(is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
    numeric = coalesce(
        _map_lookup(_C1_REPLACEMENTS, code_point.cast("string")), numeric
    )
    named = _map_lookup(_NAMED_ENTITIES, entity)
    return when(entity.startswith("#"), numeric).when(entity != "", named)


def _decode_entities(text: Column) -> Column:
    """Decode each entity once, leaving unknown entities and those without a semicolon unchanged."""

    def decode_segment(segment: Column) -> Column:
        entity = regexp_extract(segment, r"^&(#?\w++;)", 1)
        suffix = substr(segment, length(entity) + 2)
        return coalesce(concat(_resolve_entity(entity), suffix), segment)

    return array_join(transform(split(text, "(?=&)"), decode_segment), "")


def extract_article_text(html: Column) -> Column:
    """Extract the text of a page's articles, removing ``h1`` headings and decoding entities.

    Pages without an article fall back to all visible text, excluding boilerplate such as menus and
    footers.
    """
    visible_html = regexp_replace(
        html, rf"(?s)<!--.*?(?:-->|\z)|{_element_pattern(_INVISIBLE_TAGS)}", ""
    )
    articles = array_join(
        regexp_extract_all(visible_html, lit(_element_pattern("article")), 2), " "
    )
    body = regexp_replace(
        visible_html, _element_pattern("|".join(sorted(BOILERPLATE_TAGS))), " "
    )
    content = when(visible_html.rlike(r"(?i)<article[\s/>]"), articles).otherwise(body)
    block_pattern = (
        rf"{_element_pattern('h1')}|</?(?:{'|'.join(sorted(BLOCK_TAGS))}){_TAG_END}"
    )
    tag_pattern = rf"(?i)</?[a-z][^\s/<>]*+{_TAG_END}|<[!?][^>]*+>?"
    return _decode_entities(
        regexp_replace(regexp_replace(content, block_pattern, " "), tag_pattern, "")
    )


def text_fingerprint(text: Column) -> Column:
    """Return the SHA-256 digest of the text after normalising whitespace."""
    return unhex(sha2(trim(regexp_replace(text, r"(?U)\s+", " ")), 256))
