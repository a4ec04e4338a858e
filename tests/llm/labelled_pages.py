"""Synthetic, hand-labelled HTML pages. Each block of main content is wrapped in «guillemets»."""

import html
import re

_LEAD_PARAGRAPH = "<p>«The last water mill turned again on Sunday, after volunteers spent three winters on its wheel.»</p>"
_SECOND_PARAGRAPH = "<p>«Its stones will grind rye for two bakeries in the village, and visitors may watch on weekends.»</p>"
_ARTICLE_HTML = f"<h1>«The mill turns again»</h1>{_LEAD_PARAGRAPH}{_SECOND_PARAGRAPH}"
_NAV_LINKS = '<a href="/">Start</a> <a href="/a">Region</a> <a href="/b">Kultur</a>'
_COMMENT_TEXTS = (
    "My grandfather worked there until 1962, and he would have loved this.",
    "Is there any parking?",
    "Lovely.",
)


def _render_comments(template: str) -> str:
    return "".join(
        template.format(author, text)
        for author, text in zip(("Ada", "miller_77", "Jo K."), _COMMENT_TEXTS)
    )


_ANNOTATED_PAGES = {
    "section about a discussion": f"""<article>{_ARTICLE_HTML}<section id="discussion"><h2>«Discussion»</h2>
        <p>«The wheel gives less power than the old ledgers claim, which the lower river may explain.»</p></section>
        </article>""",
    "anchored headings": f"""<article><h1>«Finding things fast»</h1>{_LEAD_PARAGRAPH}<h2 id="related-work">«Related work»</h2>
        {_SECOND_PARAGRAPH}<h2 id="binary-search">«Binary search»</h2><p>«Halve the range until one item is left.»</p></article>""",
    "highlighted code": f"""<article>{_ARTICLE_HTML}<pre><code>«turns = 12 <span class="hljs-comment"># a minute</span>»</code>
        </pre></article>""",
    "foreign name": f"""<main>{_ARTICLE_HTML}<div id="kommentare">{_render_comments("<p>{0}: {1}</p>")}</div></main>""",
    "captioned comments": f"""<article>{_ARTICLE_HTML}<div class="c_83hf"><h3>Comments</h3>
        {_render_comments("<div><p>{1}</p></div>")}</div></article>""",
    "comments in an unknown language": f"""<div class="kolom">{_ARTICLE_HTML}<div class="reacties"><h3>Reacties</h3>
        {_render_comments("<div><span>{0}</span><p>{1}</p></div>")}</div></div>""",
    "comments without a box": f"""<div class="x">{_ARTICLE_HTML}<h2>3 comments</h2>
        {_render_comments("<div><div>{0}, 4 May</div><div>{1}</div></div>")}</div>""",
    "listed comments": f"""<div id="oben">{_NAV_LINKS}</div><div id="mitte"><div>{_ARTICLE_HTML}</div>
        <ul>{_render_comments("<li><cite>{0}</cite><p>{1}</p></li>")}</ul></div><div id="unten">Talbote, 2024</div>""",
    "discussion of readers": f"""<article>{_ARTICLE_HTML}</article><section id="discussion"><h2>Discussion</h2>
        {_render_comments("<div><b>{0}</b><p>{1}</p></div>")}</section>""",
    "paper": f"""<nav>{_NAV_LINKS}</nav><article><h1>«On undershot wheels»</h1>
        <section id="methods"><h2>«Methods»</h2>{_LEAD_PARAGRAPH}</section>
        <section id="side-effects"><h2>«Side effects»</h2>{_SECOND_PARAGRAPH}</section>
        <section id="legal-status"><h2>«Legal status»</h2><p>«Water rights date from 1804.»</p></section></article>""",
    "table and list": f"""<article>{_ARTICLE_HTML}<table><tr><th>«Year»<th>«Sacks»<tr><td>«1950»<td>«900»<tr><td>«1960»
        <td>«310»</table><ol><li>«Open the sluice.»<li>«Wait for the wheel.»</ol></article>""",
    "related links": f"""<article>{_ARTICLE_HTML}<section id="related"><h2>Related</h2><ul><li><a href="/x">The bridge is
        closed</a><li><a href="/y">New baker in town</a></ul></section></article>""",
    "clutter in the text": f"""<article><h1>«The mill turns again»</h1>{_LEAD_PARAGRAPH}<div class="ad">Flour, two for one.</div>
        <aside><h3>Did you know?</h3><p>Our shop is open daily.</p></aside>{_SECOND_PARAGRAPH}
        <div class="share">Tell your friends</div><div class="newsletter"><h3>Stay informed</h3><p>Get our letter
        every Friday.</p></div></article>""",
    "section about comments": f"""<article>{_ARTICLE_HTML}<h2 id="comments-in-code">«Comments in code»</h2>
        <p>«A hash sign starts a remark that the interpreter skips.»</p></article>""",
}

PAGES = {
    name: re.sub("[«»]", "", annotated_html)
    for name, annotated_html in _ANNOTATED_PAGES.items()
}
MAIN_TEXTS = {
    name: "\n".join(
        html.unescape(re.sub("<[^>]*>", "", block))
        for block in re.findall("«(.*?)»", annotated_html, re.DOTALL)
    )
    for name, annotated_html in _ANNOTATED_PAGES.items()
}
