"""Incremental HTML parsing to extract a page's text, title, links and meta tags."""

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from cohortspark.llm.payloads import web_encoding

# Elements that start a new line of text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th
    tr ul
    """.split())

# Elements whose content is not rendered.
HIDDEN_TAGS = ("script", "style", "template", "title")

# Link elements, mapped to the attribute that holds the URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "base": "href",
    "iframe": "src",
    "img": "src",
    "link": "href",
}

# Every alternative also terminates at end of input, so unclosed markup is scanned only once.
_MARKUP_RE = re.compile(
    r"""<(?: (!--)(?!-?>)
           | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)(>?)
           | [!?/][^>]*+(>?) )""",
    re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_COMMENT_END_RE = re.compile("-->")
_HIDDEN_END_RE_BY_TAG = {
    tag: re.compile(rf"(?=</{tag}[\s/>])", re.I | re.ASCII) for tag in HIDDEN_TAGS
}
_MAX_END_TAG_LENGTH = len("</template>")
_INCOMPLETE_TEXT_RE = re.compile(r"<\Z|&[#\w]*+\Z", re.ASCII)

_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_XML_ENCODING = re.compile(
    r"""\s*<\?xml[^>]*\sencoding\s*=\s*["']([\w.:-]+)""", re.ASCII
)
_LONG_NUMBER = re.compile(r"&#0*(?=\d)(\d{1,8})\d*", re.ASCII)


@dataclass
class ParsedPage:
    """The visible text (one line per block element) and metadata of a page or page chunk."""

    text: str = ""
    title: str | None = None
    links: list[dict[str, str]] = field(default_factory=list)
    metas: list[dict[str, str]] = field(default_factory=list)


class PageParser:
    """Incremental HTML parser, as lenient as a browser. Skips comments, scripts and styles.

    Whitespace is preserved inside ``pre`` and collapsed elsewhere. Self-closing hidden elements,
    as in XHTML, are treated as empty. Only an incomplete tag, entity, title or link is buffered
    between chunks, and the result does not depend on chunk boundaries.
    """

    def __init__(self):
        self._page, self._shown = ParsedPage(), []
        self._unread, self._awaited = [], 0
        self._hidden_until: re.Pattern | None = None
        self._title: list[str] | None = None
        self._has_title = self._has_text = False
        self._links: list[dict] = []
        self._open_link: dict | None = None
        self._gap, self._pre_depth = "", 0

    def read(self, chunk: str, is_last: bool = True) -> ParsedPage:
        """Parse the next chunk and return the newly extracted content."""
        self._unread.append(chunk)
        self._awaited -= len(chunk)
        # Rescan an incomplete tag only once the buffer has doubled, however small the chunks are.
        if self._awaited > 0 and not is_last:
            return ParsedPage()
        markup, position = "".join(self._unread), 0
        while True:
            if self._hidden_until:
                position = self._skip_hidden(markup, position, is_last)
                if self._hidden_until:
                    break
            match = _MARKUP_RE.search(markup, position)
            boundary = match or (
                None if is_last else _INCOMPLETE_TEXT_RE.search(markup, position)
            )
            end = boundary.start() if boundary else len(markup)
            if end > position:
                self._show(_unescape_html(markup[position:end]))
            if not match or not (
                is_last or match[4] or match[5] or _is_comment_start(match)
            ):
                position = end
                break
            position = match.end()
            if match[1]:
                self._hidden_until = _COMMENT_END_RE
            elif match[2]:
                self._tag(match[2].lower(), match[3])
        self._unread, self._awaited = [markup[position:]], len(markup) - position
        return self._taken(is_last)

    def _skip_hidden(self, markup: str, position: int, is_last: bool) -> int:
        end_match = self._hidden_until.search(markup, position)
        safe_end = (
            len(markup) if is_last else max(len(markup) - _MAX_END_TAG_LENGTH, position)
        )
        if self._title is not None:
            self._title.append(
                markup[position : end_match.start() if end_match else safe_end]
            )
            if end_match or is_last:
                self._page.title, self._title = (
                    _normalise_whitespace([_unescape_html("".join(self._title))]),
                    None,
                )
        if not end_match:
            return safe_end
        self._hidden_until = None
        return end_match.end()

    def _tag(self, tag: str, attributes: str) -> None:
        if tag.lstrip("/") in BLOCK_TAGS:
            self._gap = "\n"
            self._pre_depth = max(self._pre_depth + (tag == "pre") - (tag == "/pre"), 0)
        elif tag in HIDDEN_TAGS and not attributes.endswith("/"):
            self._hidden_until = _HIDDEN_END_RE_BY_TAG[tag]
            if tag == "title" and not self._has_title:
                self._title, self._has_title = [], True
        elif tag == "meta":
            self._page.metas.append(_parse_attributes(attributes))
        elif tag == "/a":
            self._open_link = None
        elif tag in LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[tag])
        ):
            self._links.append({"tag": tag, "url": url, "text": []})
            if tag == "a":
                self._open_link = self._links[-1]

    def _show(self, text: str) -> None:
        if self._open_link:
            self._open_link["text"].append(text)
        visible = text if self._pre_depth else " ".join(text.split())
        if not self._pre_depth and text[:1].isspace():
            self._gap = self._gap or " "
        if visible:
            self._shown += (self._gap if self._has_text else ""), visible
            self._gap = " " if not self._pre_depth and text[-1].isspace() else ""
            self._has_text = True

    def _taken(self, is_last: bool) -> ParsedPage:
        page, n_complete = self._page, len(self._links)
        if self._open_link and not is_last:
            n_complete = next(
                i for i, link in enumerate(self._links) if link is self._open_link
            )
        page.text = "".join(self._shown)
        page.links = [
            link | {"text": _normalise_whitespace(link["text"])}
            for link in self._links[:n_complete]
        ]
        self._page, self._shown, self._links = (
            ParsedPage(),
            [],
            self._links[n_complete:],
        )
        return page


def parse_html(markup: str) -> ParsedPage:
    """Parse a complete HTML document."""
    return PageParser().read(markup)


def get_header_encoding(content_type: str) -> str | None:
    """Return the first supported charset in a Content-Type header value."""
    return next(filter(None, map(web_encoding, _CHARSET.findall(content_type))), None)


def detect_markup_encoding(chunks: Iterable[bytes]) -> str | None:
    """Return the first supported charset declared anywhere in the markup.

    Markup that parses as single-byte text cannot be UTF-16, so that declaration maps to UTF-8.
    """
    encoding = next(filter(None, _iter_declared_encodings(chunks)), None)
    return "utf-8" if encoding and encoding.startswith("utf-16") else encoding


def _iter_declared_encodings(chunks: Iterable[bytes]) -> Iterator[str | None]:
    parser = PageParser()
    for index, chunk in enumerate(chunks):
        markup = chunk.decode("latin-1")
        if not index and (declaration := _XML_ENCODING.match(markup)):
            yield web_encoding(declaration[1])
        for meta in parser.read(markup, is_last=False).metas:
            if "charset" in meta:
                yield web_encoding(meta["charset"].strip(" /"))
            elif meta.get("http-equiv", "").lower() == "content-type":
                yield get_header_encoding(meta.get("content", ""))


def _is_comment_start(match: re.Match) -> bool:
    """Check for a comment opener. Ruling out an empty comment needs two characters of lookahead."""
    return bool(match[1]) and match.end() + 2 <= len(match.string)


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_RE.findall(source))
    return {name.lower(): _unescape_html(a or b or c) for name, a, b, c in matches}


def _unescape_html(text: str) -> str:
    """Unescape HTML entities, truncating decimal character references to eight digits.

    Eight digits already exceed the Unicode range, and Python rejects integer strings with
    thousands of digits.
    """
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text) if "&#" in text else text)


def _normalise_whitespace(chunks: list[str]) -> str:
    return " ".join("".join(chunks).split())
