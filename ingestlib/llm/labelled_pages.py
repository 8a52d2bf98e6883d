"""Hand-labelled HTML templates of common page components, used to train the default block classifier.

The classifier never sees the wording, so templates only specify word counts: ``{+5-40}`` is article text of 5
to 40 words, and ``{5-40}`` is non-article text. ``$name`` expands to a random template for that component.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

ARTICLE_MARKER = "article"

_TEMPLATES = {
    "page": (
        "$top $furniture <article>$story</article> $furniture $furniture",
        "$unnamed $top <main><article>$story</article> $beside</main> $beside $fine_print",
        "$furniture <article>$headline $extra $insert $extra</article> $beside",
        "$beside <div id=content>$headline <div class=entry-text>$body</div> $furniture</div> $beside",
        "$top <main>$subheading $extra $insert <section>$body</section> $insert <div>$extra</div></main> $beside",
        "<div>$menu</div> $beside <div><div>$unnamed_story</div> $beside</div> $beside <div>$fine_print</div>",
        "<div>$site_name $menu</div> $unnamed <div>$unnamed_story</div> $unnamed $unnamed",
        "$beside <div>$body</div> $beside",
        "<table><tr><td>{2-8}<tr><td>$menu<td>$subheading {+20-90}<br><br>{+2-60} $prose<td>{5-20}</table> $fine_print",
        "<div>{1-5}</div> $menu $headline $prose $extra $prose $furniture $prose $teasers $fine_print",
        "$link_bar <div>{1-7}</div> $menu $prose $subheading $prose $extra $prose $fine_print",
        "<div>{1-5}</div> $menu $teasers $teasers $fine_print",
        "$top $headline $prose $extra $furniture",
        "$prose $extra $prose",
        "$bare",
    ),
    "top": (
        "<header>$site_name</header>",
        "<header>$site_name<p>{3-20}</p></header>",
        "<div>$site_name $menu</div>",
        "$furniture",
    ),
    "site_name": ("<h1>{1-3}</h1>", "<h1><a href=/>{1-3}</a></h1>"),
    "bare": (
        "{+1-6}",
        "$prose",
        "$headline $extra",
        "<article>$story</article>",
        "$furniture",
    ),
    "story": (
        "$headline $insert $body",
        "$headline $body <div>$extra</div> $prose <div><div>$prose $extra</div></div>",
        "<div class=post-header>$headline $extra</div> $insert <div>$body</div> $furniture",
    ),
    "unnamed_story": (
        "$headline $insert $body",
        "$headline $prose <div>{2-25}</div> $body <div>$comments</div>",
        "<div>$headline</div> <div>$body</div> <div><div>$comments</div></div>",
        "<div><div>$headline</div></div> $body",
    ),
    "body": (
        "$prose $extra $prose",
        "$extra $prose $insert $extra $prose $extra",
        "$prose $subheading $extra $extra $insert $prose $subheading $prose $extra $insert",
    ),
    "headline": (
        "<h1>{+1-14}</h1>",
        "<h1>{+1-14}</h1>",
        "<h1><a href=/>{+3-12}</a></h1>",
    ),
    "subheading": ("<h2>{+1-7}</h2>",),
    "prose": (
        "<p>{+25-150}</p>",
        "<p>{+15-60}</p>",
        "<p>{+12-50} <a href=/>{+1-4}</a> {+1-30}</p>",
    ),
    "extra": (
        "<p>{+1-3}</p>",
        "<p>{+1-8}</p><p>{+1-15}</p>",
        "<p>{+5-40}</p>",
        "<p>{+1-6} <a href=/>{+1-6}</a></p>",
        "<p>{+3-40}</p><p><a href=/>{+2-9}</a></p><p>{+3-40}</p>",
        "<ul><li>{+1-4}<li>{+1-12}<li>{+1-8}</ul>",
        "<table><tr><td>{+1-3}<td>{+1-3}<tr><td>{+1-3}<td>{+1-3}</table>",
        "<blockquote>{+10-40}</blockquote>",
        "<div><pre>{+3-60}</pre></div>",
    ),
    "insert": (
        "",
        "",
        "$furniture",
        "$furniture",
        "$furniture",
        "$teasers",
        "$menu",
        "$link_bar",
    ),
    "beside": ("$furniture", "$unnamed"),
    "furniture": (
        "<nav>$menu</nav>",
        "<nav><a href=/>{1-2}</a> <a href=/>{1-3}</a></nav>",
        "<aside><p><a href=/>{3-10}</a></p></aside>",
        "<div class=cookie-notice><p>{10-50} $remark</p></div>",
        "<div class=advert>$remark</div>",
        "<div class=share>$link_bar</div>",
        "<form><p>{5-25}</p></form>",
        "<aside><h2>{1-3}</h2><p>{10-150}</p></aside>",
        "<section id=comments>$comments</section>",
        "<footer><p>$remark</p></footer>",
    ),
    "unnamed": (
        "<div>$menu</div>",
        "<div>$teasers</div>",
        "<div>$comments</div>",
        "<div><p>{10-50} <a href=/>{1-2}</a></p></div>",
        "<div><h3>{1-3}</h3><p>{8-50}</p></div>",
        "<div><h3><a href=/>{3-9}</a></h3><p>{10-25}</p><h3><a href=/>{3-9}</a></h3><p>{10-25}</p></div>",
        "<div>$remark</div>",
    ),
    "remark": (
        "{1-12}",
        "{5-40}",
        "{1-10} <a href=/>{1-12}</a>",
        "<a href=/>{2-20}</a> {2-30}",
    ),
    "menu": ("<ul>$link$link$link</ul>", "<ul>$link$link$link$link$link</ul>"),
    "link": ("<li><a href=/>{1-3}</a>",),
    "link_bar": (
        "<div><a href=/>{1-2}</a> | <a href=/>{1-2}</a> | <a href=/>{1-3}</a></div>",
    ),
    "teasers": (
        "<h3>{1-3}</h3><ul><li><a href=/>{3-10}</a><li><a href=/>{3-10}</a><li><a href=/>{3-10}</a></ul>",
    ),
    "comments": ("<h3>{1-2}</h3>$comment", "$comment$comment$comment"),
    "comment": (
        "<div><p><a href=/>{1-2}</a> {0-4}<p>{4-50}</div>",
        "<div><b>{1-2}</b><p>{4-50}</p></div>",
    ),
    "fine_print": (
        "$link_bar<p>{3-12}</p>",
        "$menu<div>{2-10}</div>",
        "<p>{2-8} <a href=/>{2-6}</a></p>",
    ),
}


def generate_example_pages(count: int = 600, seed: int = 0) -> Iterator[str]:
    """Generate pages from the templates. A block starts with ``ARTICLE_MARKER`` if and only if it is article text."""
    rng = random.Random(seed)

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$(\w+)",
            lambda match: expand_template(match[1]),
            rng.choice(_TEMPLATES[name]),
        )

    def fill_placeholder(match: re.Match) -> str:
        return " ".join(
            [ARTICLE_MARKER if match[1] else "other"]
            * rng.randint(int(match[2]), int(match[3]))
        )

    return (
        re.sub(r"\{(\+?)(\d+)-(\d+)\}", fill_placeholder, expand_template("page"))
        for _ in range(count)
    )
