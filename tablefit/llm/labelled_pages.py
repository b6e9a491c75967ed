"""Labelled pages from which the main-text model learns.

They are made up: common layouts of articles, with ``data-main`` on each element
that belongs to the article.  ``{long}``, ``{line}`` and ``{tiny}`` stand for a
paragraph, a sentence and a word or two.
"""

PAGES = (
    """<html><head><title>{line}</title></head><body>
    <nav><ul><li><a>{tiny}</a></li><li><a>{tiny}</a></li><li><a>{tiny}</a></li></ul></nav>
    <div class="ad">{line}</div>
    <article data-main><h1 data-main>{line}</h1><p data-main>{long}</p><p data-main>{tiny}</p>
    <p data-main>{line}</p><p data-main>{long}</p></article><footer>{line}</footer></body></html>""",
    """<body><header><div class="logo">{tiny}</div><nav class="main-nav"><a>{tiny}</a> <a>{tiny}</a></nav></header>
    <main data-main><h1 data-main>{line}</h1><p data-main>{line}</p><h2 data-main>{tiny}</h2>
    <p data-main>{long}</p><ul data-main><li data-main>{line}</li><li data-main>{tiny}</li></ul>
    <p data-main>{tiny}</p><aside class="related"><h3>{tiny}</h3><ul><li><a>{line}</a></li><li><a>{line}</a></li></ul></aside>
    <p data-main>{long}</p></main><aside><h2>{tiny}</h2><p>{line}</p></aside>
    <footer><p>{line}</p><p><a>{tiny}</a> <a>{tiny}</a></p></footer></body>""",
    """<body><div id="header"><h2>{tiny}</h2></div><div id="menu"><ul><li><a>{tiny}</a></li><li><a>{tiny}</a></li></ul></div>
    <div id="wrapper"><div id="content" data-main><h1 data-main>{line}</h1><p data-main>{long}</p>
    <blockquote data-main><p data-main>{line}</p></blockquote><p data-main>{long}</p><p data-main>{tiny}</p></div>
    <div id="sidebar"><h3>{tiny}</h3><p>{long}</p><ul><li><a>{line}</a></li></ul></div></div>
    <div id="comments"><h3>{tiny}</h3><div class="comment"><p>{long}</p></div><div class="comment"><p>{line}</p></div></div>
    <div id="footer"><p>{line}</p></div></body>""",
    """<body><div class="cookie-notice"><p>{line}</p><button>{tiny}</button></div>
    <div class="top"><a>{tiny}</a> <a>{tiny}</a> <a>{tiny}</a></div>
    <div class="post" data-main><h1 data-main>{line}</h1><div class="entry-content" data-main><p data-main>{long}</p>
    <p data-main>{line}</p><div class="advert"><p>{line}</p></div><p data-main>{long}</p>
    <pre data-main>{line}</pre></div></div>
    <section class="comments"><h2>{tiny}</h2><article class="comment"><header>{tiny}</header><p>{long}</p></article>
    <article class="comment"><p>{line}</p></article><form><label>{tiny}</label><textarea>{tiny}</textarea></form></section></body>""",
    """<body><div><a>{tiny}</a><a>{tiny}</a><a>{tiny}</a><a>{tiny}</a></div><div data-main><h1 data-main>{line}</h1>
    <p data-main>{long}</p><p data-main>{long}</p><p data-main>{line}</p></div><div><a>{line}</a><a>{line}</a></div>
    <div><p>{tiny}</p></div></body>""",
    """<body><nav>{tiny}</nav><article data-main><header data-main><h1 data-main>{line}</h1></header><p data-main>{line}</p>
    <p data-main>{tiny}</p><table data-main><tr data-main><td data-main>{tiny}</td><td data-main>{tiny}</td></tr></table>
    <figure data-main><figcaption data-main>{line}</figcaption></figure><form class="newsletter"><p>{line}</p><label>{tiny}</label></form>
    <p data-main>{long}</p><div class="share"><a>{tiny}</a> <a>{tiny}</a></div><footer class="tags"><a>{tiny}</a></footer></article>
    <div class="banner"><p>{long}</p></div><footer><div>{line}</div></footer></body>""",
    """<body><div role="banner">{tiny}</div><div role="navigation"><ul><li><a>{tiny}</a></li></ul></div>
    <div role="main" data-main><h2 data-main>{line}</h2><div data-main>{long}</div><div data-main>{long}</div>
    <div data-main>{line}</div></div><div role="complementary"><p>{long}</p></div><div role="contentinfo">{line}</div></body>""",
    """<body><div class="notice"><p>{long}</p></div><div class="breadcrumbs"><a>{tiny}</a> <a>{tiny}</a></div>
    <article class="article-body" data-main><h1 data-main>{line}</h1><section data-main><h2 data-main>{tiny}</h2><p data-main>{long}</p>
    </section><section data-main><h2 data-main>{tiny}</h2><p data-main>{line}</p><ol data-main><li data-main>{line}</li></ol></section>
    <section class="comments"><h2>{tiny}</h2><ul><li><p>{long}</p></li><li><p>{line}</p></li></ul></section></article>
    <div class="popup"><p>{line}</p></div></body>""",
    """<body><nav><a>{tiny}</a></nav><article data-main><h1 data-main>{tiny}</h1><p data-main>{tiny}</p></article>
    <footer>{long}</footer></body>""",
    """<body><article data-main><p data-main>{line}</p></article><div class="sponsored"><p>{long}</p></div>
    <aside class="sidebar"><div class="widget"><p>{long}</p></div></aside></body>""",
    """<body><div class="consent">{long}</div><header><h1>{tiny}</h1></header><div class="alert"><p>{line}</p></div>
    <article data-main><h1 data-main>{tiny}</h1><p data-main>{tiny}</p><aside class="sidebar"><p>{line}</p></aside>
    <p data-main>{line}</p><div class="comments"><h3>{tiny}</h3><p>{long}</p></div></article>
    <form><label>{tiny}</label><input></form><footer>{tiny}</footer></body>""",
    """<body><div id="main" data-main><div class="story" data-main><p data-main>{line}</p><p data-main>{tiny}</p></div>
    <section id="responses" class="comments"><p>{line}</p></section></div><div class="sidebar"><p>{long}</p></div></body>""",
    """<body><p data-main>{long}</p><p data-main>{line}</p><p data-main>{long}</p></body>""",
    """<body><p data-main>{line}</p><p data-main>{line}</p></body>""",
    """<body><h1 data-main>{line}</h1><p data-main>{line}</p><p data-main>{tiny}</p><hr><p data-main>{long}</p></body>""",
    """<body><div class="wrap"><ul><li><a>{tiny}</a></li><li><a>{tiny}</a></li></ul>
    <div class="left" data-main><h1 data-main>{line}</h1><p data-main>{line}</p><p data-main>{line}</p></div>
    <div class="right sidebar"><p>{line}</p></div><div id="comments"><p>{long}</p></div><form><p>{line}</p></form></div>
    <div class="footer">{tiny}</div></body>""",
    """<body><div class="page"><div class="nav"><a>{tiny}</a></div><div class="row"><div class="col-8" data-main>
    <h2 data-main>{line}</h2><p data-main>{line}</p><div data-main><p data-main>{long}</p></div><p data-main>{tiny}</p></div>
    <div class="col-4"><h4>{tiny}</h4><ul><li><a>{line}</a></li><li><a>{line}</a></li></ul></div></div></div></body>""",
    """<body><table><tr><td><a>{tiny}</a><br><a>{tiny}</a></td><td data-main><h1 data-main>{line}</h1><p data-main>{long}</p>
    <p data-main>{line}</p></td></tr></table><div>{tiny}</div></body>""",
)

FILLERS = {
    "long": "The harbour was quiet that morning, and the boats that had come in during the night "
            "lay close together along the wall. Nobody on the quay could say who had called them, "
            "or why they had all turned back at once. By noon the wind had changed.",
    "line": "The boats came back before the wind turned.",
    "tiny": "More boats",
}


#: Each page is used with paragraphs of these lengths, in times the filler, and with brief ones.
LENGTHS = (1, 4, 60)
BRIEF = {"long": "It was late.", "line": "They came.", "tiny": "More"}


def pages() -> list[str]:
    """The labelled pages with their fillers in place."""
    fillers = [FILLERS | {"long": " ".join([FILLERS["long"]] * times)} for times in LENGTHS]
    return [page.format(**words) for words in [*fillers, BRIEF] for page in PAGES]
