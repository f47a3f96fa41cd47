"""Field extraction from stored HTML pages with column expressions.

The board's pages are templated but not well-formed XML (unclosed tags,
a ``</p>`` inside a script), so fields are taken with regular expressions
after script, style and comment blocks are removed.  An element whose
closing tag is missing (a truncated body) does not match and yields NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.functions.text import _c, empty_to_null, squash_ws

# Character entities decoded in element text, '&amp;' last so that a
# double-escaped entity such as '&amp;quot;' is decoded only once.
ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&middot;", "·"),
    ("&copy;", "©"),
    ("&amp;", "&"),
]

# Script, style and comment blocks.  Each pattern is written as an
# "unrolled loop" (runs of non-'<' characters, then a '<' that does not
# start the closing tag), which matches exactly what a lazy '.*?' up to
# the first closing tag matches.  The loops are possessive: they need no
# stack, however long a page is.
_BLOCKS = [
    r"(?i)<script\b[^<]*+(?:<(?!/script\s*>)[^<]*+)*+</script\s*>",
    r"(?i)<style\b[^<]*+(?:<(?!/style\s*>)[^<]*+)*+</style\s*>",
    r"<!--[^-]*+(?:-(?!->)[^-]*+)*+-->",
]


def strip_blocks(html) -> Column:
    """Remove script, style and comment blocks."""
    out = _c(html)
    for pattern in _BLOCKS:
        out = F.regexp_replace(out, pattern, "")
    return out


def decode_entities(c) -> Column:
    """Decode the supported character entities once ('&amp;' last)."""
    c = _c(c)
    for ent, ch in ENTITIES:
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def markup_to_text(fragment) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded,
    white space squashed, ends trimmed, empty as NULL."""
    no_tags = F.regexp_replace(_c(fragment), r"<[^>]*>", "")
    text = squash_ws(decode_entities(no_tags))
    return empty_to_null(text)


def _class_attr(cls: str) -> str:
    return rf"""\bclass\s*=\s*"(?:[^"]*\s)?{cls}(?:\s[^"]*)?\""""


def _element_pattern(tag: str, cls: str | None) -> str:
    """First ``<tag class=cls>`` element; group 1 is its inner markup up to
    the first closing tag (unrolled loop, see _BLOCKS).

    List items cannot hold each other, so one that isn't closed before the
    next begins doesn't match."""
    attrs = rf"[^>]*{_class_attr(cls)}[^>]*" if cls else r"[^>]*"
    end = rf"/?{tag}\b" if tag == "li" else rf"/{tag}\s*>"
    inner = rf"[^<]*+(?:<(?!{end})[^<]*+)*+"
    return rf"(?is)<{tag}\b{attrs}>({inner})</{tag}\s*>"


def element_inner(clean_html, tag: str, cls: str | None = None) -> Column:
    """Inner markup of the first ``<tag class="cls">`` element.

    NULL when the element is absent, not closed, or empty (one scan).
    """
    return empty_to_null(F.regexp_extract(_c(clean_html), _element_pattern(tag, cls), 1))


def element_present_inner(clean_html, tag: str, cls: str | None = None) -> Column:
    """Inner markup of the element ('' when empty), NULL only when absent.

    The whole element is matched once in the page; its inner part is then
    taken from that short match.
    """
    pattern = _element_pattern(tag, cls)
    whole = F.regexp_extract(_c(clean_html), pattern, 0)
    return F.when(whole != F.lit(""), F.regexp_extract(whole, pattern, 1))


def element_text(clean_html, tag: str, cls: str | None = None) -> Column:
    """Visible text of the first matching element, NULL when absent or empty."""
    return markup_to_text(element_inner(clean_html, tag, cls))


def attribute_of(clean_html, tag: str, attr: str) -> Column:
    """Value of ``attr`` on the first ``tag`` element carrying it."""
    pattern = rf'(?is)<{tag}\b[^>]*\b{attr}\s*=\s*"([^"]*)"'
    return empty_to_null(F.regexp_extract(_c(clean_html), pattern, 1))


def list_item_texts(clean_html, list_tag: str, cls: str) -> Column:
    """Texts of the ``li`` items of the first ``<list_tag class=cls>``, in order.

    NULL when the list is absent; an empty list gives an empty array.
    """
    inner = element_present_inner(clean_html, list_tag, cls)
    items = F.regexp_extract_all(inner, F.lit(r"(?is)<li\b[^>]*>(.*?)</li\s*>"), F.lit(1))
    return F.when(inner.isNotNull(), F.transform(items, lambda x: markup_to_text(x)))


_HREF = r'(?is)\bhref\s*=\s*"([^"]*)"'


def anchor_hrefs(clean_html, cls: str) -> Column:
    """hrefs of the ``a`` elements of class ``cls``, in document order."""
    tags = F.regexp_extract_all(_c(clean_html), F.lit(r"(?is)<a\b[^>]*>"), F.lit(0))
    with_cls = F.filter(tags, lambda t: t.rlike(rf"(?is){_class_attr(cls)}"))
    hrefs = F.transform(with_cls, lambda t: F.regexp_extract(t, _HREF, 1))
    return F.filter(hrefs, lambda h: h != F.lit(""))


def first_href(clean_html, cls: str) -> Column:
    """href of the first ``a`` element of class ``cls``, closed or not."""
    tag = F.regexp_extract(_c(clean_html), rf"(?is)<a\b[^>]*{_class_attr(cls)}[^>]*>", 0)
    return empty_to_null(F.regexp_extract(tag, _HREF, 1))


@dataclass(frozen=True)
class Field:
    """Where a record field sits in a page and how it is typed.

    ``tag``/``cls`` select the first element (``cls`` optional).  With
    ``attr`` the field is that attribute's value, otherwise the element's
    text.  ``items`` takes the texts of the element's ``li`` items as an
    array (NULL when the element is absent).  ``cast`` converts the text
    with ``try_cast`` (``'date'`` parses yyyy-MM-dd), so an invalid value
    is NULL, never an error.
    """

    tag: str
    cls: str | None = None
    attr: str | None = None
    items: bool = False
    cast: str | None = None


def field_value(clean_html, field: Field) -> Column:
    """Column expression of one field over script-free page markup."""
    if field.items:
        value = list_item_texts(clean_html, field.tag, field.cls)
    elif field.attr:
        value = attribute_of(clean_html, field.tag, field.attr)
    else:
        value = element_text(clean_html, field.tag, field.cls)
    if field.cast == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if field.cast:
        return value.try_cast(field.cast)
    return value
