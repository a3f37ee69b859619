"""Sample HTML page layouts and their expected main text. All sites, articles and comments are synthetic."""

from __future__ import annotations

TITLE = "Ferry timetable changes in spring"
FIRST_PARAGRAPH = (
    "The harbour office has published the new timetable, and the morning ferry will leave twenty minutes earlier "
    "than it does now. Commuters had asked for the change for several years."
)
SHORT_PARAGRAPH = "Fares stay the same."
LAST_PARAGRAPH = (
    "An evening crossing is added on Fridays and Saturdays until the end of September. The office will review the "
    "number of passengers in autumn and then decide whether the extra crossing stays through the winter."
)
MAIN_TEXT = "\n\n".join([TITLE, FIRST_PARAGRAPH, SHORT_PARAGRAPH, LAST_PARAGRAPH])

_PARAGRAPHS = f"<p>{FIRST_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p><p>{LAST_PARAGRAPH}</p>"
_BODY = f"<h1>{TITLE}</h1>{_PARAGRAPHS}"
_LINKS = "".join(
    f'<li><a href="/{label}">{label}</a></li>'
    for label in ("Home", "News", "Sport", "Weather", "Contact")
)
_COMMENT = "<p>I have taken this boat for years and I never thought that they would listen to us. Well done, all.</p>"
_COMMENTS = f"<h3>Readers write</h3>{f'<article><b>Sam</b>{_COMMENT}</article>' * 12}"
_COOKIE_NOTICE = "We use cookies to make this site work, and by staying here you agree to all of them. See our policy."
_FOOTER = "&copy; Harbour Gazette. All rights reserved."

LAYOUTS = {
    "semantic": (
        f"<header><h1>Harbour Gazette</h1><nav><ul>{_LINKS}</ul></nav></header><main><article>{_BODY}</article>"
        f"<aside><p>{_COOKIE_NOTICE}</p></aside></main><footer>{_FOOTER}</footer>"
    ),
    "comments longer than the article": f'<article>{_BODY}</article><section id="comments">{_COMMENTS}</section>',
    "clutter inside the article": (
        f'<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p><div class="adSlot"><p>{_COOKIE_NOTICE}</p></div>'
        f'<p>{SHORT_PARAGRAPH}</p><script>show("<p>")</script><p>{LAST_PARAGRAPH}</p><div class="share-bar">Share this story</div>'
        f'<form><label>Your address</label><input></form><div class="comment-list">{_COMMENTS}</div></article>'
    ),
    "named divs": (
        f'<div class="cookie-notice">{_COOKIE_NOTICE}</div><div id="menu"><ul>{_LINKS}</ul></div>'
        f'<div class="post-body">{_BODY}</div><div class="sidebar">{_COMMENT}</div><div id="footer">{_FOOTER}</div>'
    ),
    "headline outside the body": (
        f'<div id="menu"><ul>{_LINKS}</ul></div><div class="post"><h1>{TITLE}</h1>'
        f'<div class="entry">{_PARAGRAPHS}</div></div><div id="footer">{_FOOTER}</div>'
    ),
    "nameless divs": f"<div><ul>{_LINKS}</ul></div><div>{_COOKIE_NOTICE}</div><div>{_BODY}</div><div>{_FOOTER}</div>",
    "nameless comments": f"<div><div>{_BODY}</div><div>{_COMMENT * 8}</div></div><div>{_FOOTER}</div>",
    "line breaks": f"<div><ul>{_LINKS}</ul></div><div><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>{SHORT_PARAGRAPH}<br> <br>{LAST_PARAGRAPH}</div>",
    "table": f"<table><tr><td><ul>{_LINKS}</ul><td>{_BODY}<tr><td colspan=2>{_FOOTER}</table>",
    "wrapped in a form": f'<form><div class="with-sidebar"><ul>{_LINKS}</ul><div>{_BODY}</div></div></form>',
    "straight in the body": f"<nav><ul>{_LINKS}</ul></nav>{_BODY}<footer>{_FOOTER}</footer>",
    "sections": (
        f"<ul>{_LINKS}</ul><main><h1>{TITLE}</h1><section><p>{FIRST_PARAGRAPH}</p></section>"
        f"<section><ul><li>{SHORT_PARAGRAPH}</ul><blockquote>{LAST_PARAGRAPH}</blockquote></section></main><div>{_COOKIE_NOTICE}</div>"
    ),
    "unclosed tags": f"<nav><a href=/>Home</nav><article><h1>{TITLE}<p><b>{FIRST_PARAGRAPH}<br><p>{SHORT_PARAGRAPH}<p><i>{LAST_PARAGRAPH}",
    "hidden parts": (
        f'<article>{_BODY}<p hidden>{_COOKIE_NOTICE}</p><div style="display: none">{_COOKIE_NOTICE}</div><!-- <p>old</p> -->'
        f"<noscript><p>{_COOKIE_NOTICE}</p></noscript><style>p {{ margin: 0 }}</style></article>"
    ),
    "nothing else": _BODY,
}
