"""A lenient, single-pass HTML tokenizer that emits tag and text tokens without building a DOM tree."""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, takewhile
from typing import NamedTuple

# HTML element categories: hidden, void (no end tag), inline, and implicitly closed by a sibling.
HIDDEN_TAGS_PATTERN = (
    "script|style|title|noscript|template|svg|iframe|textarea|select|object|canvas"
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
SIBLING_CLOSED_TAGS = frozenset("li dt dd td th tr".split())

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

# Some sites wrap the whole page in a form, or name a wrapper after its sidebar.
WRAPPER_MARKERS = frozenset({"form", "sidebar"})

# Elements that mark a page's main content. The more specific element has the higher rank.
LANDMARKS = {"main": 1, "article": 2}

MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <[!?][^>]*+>?
    | <({HIDDEN_TAGS_PATTERN})(?![\w:-])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][\w:-]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | ([^<]++|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
STATE_PREFIXES = ("has-", "is-", "no-", "with-", "tag-", "category-")
STATE_SUFFIXES = ("-open", "-closed", "-enabled", "-disabled")
LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Token(NamedTuple):
    """A tag (such as ``p`` or ``/p``) or text (``#text`` or ``#link``), with its boilerplate and landmark context."""

    name: str
    in_furniture: bool
    landmark: int
    text: str = ""
    n_words: int = 0


class Element(NamedTuple):
    """An open element and the state its descendants inherit. ``furniture`` is the active boilerplate marker, if any."""

    name: str
    furniture: str
    landmark: int
    in_link: bool


def _label_words(labels: str) -> Iterator[str]:
    """Split labels like ``main-menu`` or ``mainMenu`` into words, skipping state labels like ``has-menu``."""
    for label in labels.split():
        kebab_case = "-".join(LABEL_WORD_PATTERN.findall(label)).lower()
        if not (
            kebab_case.startswith(STATE_PREFIXES) or kebab_case.endswith(STATE_SUFFIXES)
        ):
            yield from kebab_case.split("-") + re.findall("[a-z]+", label.lower())


def _find_boilerplate_marker(tag: str, attributes: str) -> str:
    """Return an element's boilerplate marker, or an empty string. Non-wrapper markers take precedence."""
    markers = {tag} & BOILERPLATE_TAGS
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            return "hidden"
        if name in ("class", "id", "role"):
            markers |= BOILERPLATE_WORDS.intersection(_label_words(value))
    return min(markers - WRAPPER_MARKERS or markers, default="")


def _open_element(name: str, attributes: str, parent: Element) -> Element:
    """Create an element that inherits its parent's state.

    A landmark clears the boilerplate marker of a wrapper, and an article's headline clears that of its header.
    """
    marker = parent.furniture
    is_headline = (
        name == "h1" and marker == "header" and parent.landmark == LANDMARKS["article"]
    )
    if (
        is_headline
        or name in ("html", "body", "main")
        or name == "article"
        and marker == "form"
    ):
        marker = ""
    elif not marker or marker in WRAPPER_MARKERS:
        marker = _find_boilerplate_marker(name, attributes) or marker
    landmark = (
        parent.landmark if marker else max(parent.landmark, LANDMARKS.get(name, 0))
    )
    return Element(name, marker, landmark, parent.in_link or name == "a")


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, decoding character references and skipping comments and hidden tags such as ``script``."""
    tokens = []
    stack = [Element("", "", 0, False)]
    n_open = Counter()

    def close_element(name: str) -> Element:
        while True:
            element = stack.pop()
            n_open[element.name] -= 1
            if element.name == name:
                return element

    for _, slash, name, attributes, text in MARKUP_PATTERN.findall(page):
        element = stack[-1]
        if text:
            text = html.unescape(text)
            kind = "#link" if element.in_link else "#text"
            tokens.append(
                Token(
                    kind,
                    bool(element.furniture),
                    element.landmark,
                    text,
                    len(text.split()),
                )
            )
        elif name:
            name = name.lower()
            if slash:
                element = close_element(name) if n_open.get(name) else element
            elif (
                name not in VOID_TAGS
                and not attributes.endswith(('"/', "'/", " /"))
                and attributes != "/"
            ):
                if n_open.get("p") and name not in INLINE_TAGS and name != "button":
                    close_element("p")
                if name in SIBLING_CLOSED_TAGS and stack[-1].name == name:
                    close_element(name)
                if name == "h1" and stack[-1].furniture in WRAPPER_MARKERS:
                    # An element containing the page's headline is a wrapper, so the rest of it is not boilerplate.
                    wrappers = list(
                        takewhile(lambda ancestor: ancestor.furniture, reversed(stack))
                    )
                    stack[-len(wrappers) :] = [
                        ancestor._replace(furniture="")
                        for ancestor in reversed(wrappers)
                    ]
                element = _open_element(name, attributes, stack[-1])
                stack.append(element)
                n_open[name] += 1
            tokens.append(
                Token(slash + name, bool(element.furniture), stack[-1].landmark)
            )
    return tokens


def _breaks_line(token: Token) -> bool:
    return not token.text and token.name.lstrip("/") not in INLINE_TAGS


def iter_text_blocks(
    tokens: list[Token], indices: Iterable[int]
) -> Iterator[tuple[str, list[int]]]:
    """Group the tokens at ``indices`` into blocks, yielding each one's whitespace-collapsed text and token indices."""
    for is_break, block_indices in groupby(indices, lambda i: _breaks_line(tokens[i])):
        if not is_break:
            block_indices = list(block_indices)
            if text := " ".join("".join(tokens[i].text for i in block_indices).split()):
                yield text, block_indices


def render(tokens: list[Token], indices: Iterable[int]) -> str:
    """Render the tokens at ``indices`` as plain text, one block per line, excluding boilerplate text."""
    content_indices = (
        i for i in indices if not (tokens[i].text and tokens[i].in_furniture)
    )
    return "\n".join(text for text, _ in iter_text_blocks(tokens, content_indices))
