"""Tokenize HTML into a flat list of tags and text runs. Handles any input in linear time, even malformed markup."""

import re
from collections import Counter
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple

# Block-level elements, void elements, and elements with optional end tags.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

# Boilerplate: elements that are never article content, identified by tag or by class, id or role keywords.
BOILERPLATE = "furniture"
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe label menu nav noscript select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that identify a page's main content container.
_MAIN_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
# Minimum word count for a paragraph; shorter blocks may be bylines, dates or captions.
_PARAGRAPH_WORDS = 20

_MARKUP = re.compile(
    r"""<(?: (script|style|title|textarea)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | !-- .*? (?:-->|\Z)
           | [!?] [^>]* >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Skip classes such as "has-sidebar", which describe an element's contents rather than its role.
_NAME_WORD = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*|([a-z]+)")
# A slash at the end of an unquoted value, as in action=/search/, belongs to the value.
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag or a text run. For text, ``words`` is the word count and ``tag`` is the enclosing block's tag."""

    kind: str
    tag: str
    text: str = ""
    words: int = 0

    @property
    def ends_block(self) -> bool:
        return self.kind == "tag" and (
            self.tag in BLOCK_TAGS or self.tag == BOILERPLATE
        )


class Page(NamedTuple):
    """A page's tokens and its article and main-content spans. Each boilerplate element is collapsed to one tag.

    ``goes_on`` is true if the marked article appears to be partial, with the content continuing elsewhere.
    """

    tokens: list[Token]
    article: range | None
    main: range | None
    goes_on: bool


class _Element(NamedTuple):
    tag: str
    block: str
    role: str | None
    start: int


def parse_page(html: str) -> Page:
    """Tokenize a page, dropping scripts, styles and comments and decoding character references."""
    tokens, spans = _tokenize(html)
    word_cumsum = list(accumulate((token.words for token in tokens), initial=0))
    landmark_cumsum = list(
        accumulate((token.tag in ("h1", "main") for token in tokens), initial=0)
    )

    def count_in_span(prefix_sums: list[int], span: range) -> int:
        return prefix_sums[span.stop] - prefix_sums[span.start]

    # An element with an h1 or main tag and most of the words is a page wrapper, even if it is named like boilerplate.
    boilerplate_ends = {
        span.start: span.stop
        for span in spans[BOILERPLATE]
        if not (
            count_in_span(landmark_cumsum, span)
            and 2 * count_in_span(word_cumsum, span) > word_cumsum[-1]
        )
    }
    filtered_tokens, index_map, skip_until = [], [], 0
    for index, token in enumerate(tokens):
        index_map.append(len(filtered_tokens))
        if index >= skip_until:
            skip_until = boilerplate_ends.get(index, 0)
            filtered_tokens.append(
                Token("tag", BOILERPLATE) if skip_until and token.ends_block else token
            )
    index_map.append(len(filtered_tokens))

    word_cumsum = list(
        accumulate(
            (token.words * (token.kind == "word") for token in filtered_tokens),
            initial=0,
        )
    )
    headline_cumsum = list(
        accumulate((token.tag == "h1" for token in filtered_tokens), initial=0)
    )

    def remap_spans(role: str) -> list[range]:
        return [
            range(index_map[span.start], index_map[span.stop]) for span in spans[role]
        ]

    def find_primary_span(role: str) -> range | None:
        large_spans = [
            span
            for span in remap_spans(role)
            if 3 * count_in_span(word_cumsum, span) > word_cumsum[-1]
        ]
        titled_spans = (
            [span for span in remap_spans(role) if count_in_span(headline_cumsum, span)]
            if role == "article"
            else []
        )
        return max(
            titled_spans or large_spans,
            key=lambda span: count_in_span(word_cumsum, span),
            default=None,
        )

    def is_lead_only(article: range) -> bool:
        """Return whether the article has at most a headline and a lead paragraph, with most words outside it."""
        blocks = groupby(
            filtered_tokens[article.start : article.stop],
            lambda token: token.ends_block,
        )
        sizes = (
            sum(token.words for token in block if token.tag != "h1")
            for _, block in blocks
        )
        return (
            2 * count_in_span(word_cumsum, article) < word_cumsum[-1]
            and sum(size >= _PARAGRAPH_WORDS for size in sizes) < 2
        )

    def is_continuation(span: range) -> bool:
        """Return whether the span has words but no headline (a separate article) or linked subheading (a teaser)."""
        is_teaser = any(
            token.kind == "link" and token.tag in _SUBHEADINGS
            for token in filtered_tokens[span.start : span.stop]
        )
        return (
            count_in_span(word_cumsum, span) > 0
            and not count_in_span(headline_cumsum, span)
            and not is_teaser
        )

    article = find_primary_span("article")
    other_articles = (span for span in remap_spans("article") if span != article)
    is_partial = article is not None and (
        is_lead_only(article) or any(map(is_continuation, other_articles))
    )
    return Page(filtered_tokens, article, find_primary_span("main"), is_partial)


def _tokenize(html: str) -> tuple[list[Token], dict[str, list[range]]]:
    """Return all tokens and the spans of the boilerplate, article and main-content elements."""
    tokens = []
    spans = {BOILERPLATE: [], "article": [], "main": []}
    stack = [_Element("", "body", None, 0)]
    open_tags = Counter()

    def add_text(raw: str) -> None:
        if raw:
            text = unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", raw))
            tokens.append(
                Token(
                    "link" if open_tags["a"] else "word",
                    stack[-1].block,
                    text,
                    len(text.split()),
                )
            )

    def close_element(tag: str) -> None:
        while len(stack) > 1:
            element = stack.pop()
            open_tags[element.tag] -= 1
            if element.role:
                spans[element.role].append(range(element.start, len(tokens)))
            if element.tag == tag:
                break

    position = 0
    for match in _MARKUP.finditer(html):
        add_text(html[position : match.start()])
        position = match.end()
        _, is_end, tag, attributes = match.groups()
        if tag is None:
            continue
        tag, block = tag.lower(), stack[-1].block
        ends_paragraph = block == "p" and tag in BLOCK_TAGS and tag != "br"
        if not is_end and (
            ends_paragraph or (block == tag and tag in _IMPLICITLY_CLOSED_TAGS)
        ):
            close_element(block)
        tokens.append(Token("tag", tag))
        if is_end:
            if open_tags[tag]:
                close_element(tag)
        elif tag not in _VOID_TAGS and not _SELF_CLOSING.search(attributes):
            role = _classify_element(tag, attributes, open_tags["article"] > 0)
            stack.append(
                _Element(
                    tag,
                    tag if tag in BLOCK_TAGS else stack[-1].block,
                    role,
                    len(tokens) - 1,
                )
            )
            open_tags[tag] += 1
    add_text(html[position:])
    close_element("")
    return tokens, spans


def _classify_element(tag: str, attributes: str, in_article: bool) -> str | None:
    """Return an element's role. Inside an article, treat a header as its headline and a nested article as a comment."""
    if tag in ("html", "body"):
        return None
    keywords = {tag} & {"main"}
    if attributes:
        values = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes.lower())
        }
        if "hidden" in values or "display:none" in values.get("style", "").replace(
            " ", ""
        ):
            return BOILERPLATE
        keywords.update(
            _NAME_WORD.findall(
                " ".join(
                    values.get(name, "") for name in ("class", "id", "role", "itemprop")
                )
            )
        )
    if in_article and (tag == "header" or "header" in keywords):
        return BOILERPLATE if keywords & _BOILERPLATE_KEYWORDS - {"header"} else None
    if (
        tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
        or (tag == "article" and in_article)
    ):
        return BOILERPLATE
    return (
        "article"
        if tag == "article"
        else "main" if keywords & _MAIN_CONTENT_KEYWORDS else None
    )
