"""Extract the text, title, meta tags and links from possibly malformed HTML in linear time."""

import re
from dataclasses import dataclass, field
from html import unescape

# Block tags insert a line break; table cell tags only insert a space.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary"
    " table tr ul".split()
)
_CELL_TAGS = frozenset({"td", "th"})
# Maps each linking tag to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Unterminated markup matches to the end of the page, so the same input is never rescanned.
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
      | (?P<raw>script|style|template|title)(?![^\s/>])(?P<raw_rest>{_TAG_BODY_PATTERN})>?
        (?P<content>.*?)(?:</(?P=raw)(?![^\s/>])[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>{_TAG_BODY_PATTERN})>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Python raises an error when parsing integers with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}")


@dataclass
class ParsedPage:
    """Extracted page content. ``text`` has one whitespace-normalized line per title or block."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(html: str) -> ParsedPage:
    """Parse an HTML page, excluding comments, scripts, styles and templates from its text."""
    page, text_parts, position = ParsedPage(), [], 0
    open_link, link_start = None, 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if position < markup.start():
            text_parts.append(_to_single_line(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["name"] or markup["raw"] or "").lower()
        if tag in _BLOCK_TAGS:
            text_parts.append("\n")
        elif tag in _CELL_TAGS:
            text_parts.append(" ")
        elif tag == "title" and markup["raw"] and page.title is None:
            page.title = " ".join(_unescape(markup["content"]).split())
            text_parts.append(f"\n{page.title}\n")
        elif tag == "a" and open_link:
            open_link["text"], open_link = (
                " ".join("".join(text_parts[link_start:]).split()),
                None,
            )

        if markup["closing"] or not (tag in _LINK_ATTRIBUTES or tag == "meta"):
            continue
        attributes = _parse_attributes(markup["rest"] or markup["raw_rest"] or "")
        if tag == "meta":
            page.metas.append(attributes)
        elif (url_attr := _LINK_ATTRIBUTES[tag]) in attributes:
            page.links.append(
                {"path": f"{tag.upper()}@/{url_attr}", "url": attributes[url_attr]}
            )
            if tag == "a":
                open_link = page.links[-1]
                link_start = len(text_parts)
    lines = ("".join(text_parts) + _to_single_line(html[position:])).split("\n")
    page.text = "\n".join(filter(None, (" ".join(line.split()) for line in lines)))
    return page


def _unescape(text: str) -> str:
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("&#65533", text))
        if "&" in text
        else text
    )


def _to_single_line(text: str) -> str:
    return _unescape(text).replace("\n", " ")


def _parse_attributes(tag_body: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *values in _ATTRIBUTE_PATTERN.findall(tag_body):
        attributes.setdefault(name.lower(), _unescape("".join(values)))
    return attributes
