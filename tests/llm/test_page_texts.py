"""Main text of pages with and without telling tags and names.  All pages are made up."""

import time

import pytest

from hubpulse.llm.tag_paths import main_text

TEXT = [f"Paragraph {i} tells, at some length, how the river rose in spring; the mill stood still, and nobody came. " * 2 for i in range(5)]
PROSE = "".join(f"<p>{t}</p>" for t in TEXT)
WANTED = "\n\n".join(["The mill", *(t.strip() for t in TEXT)])
LINKS = "<div><ul>" + "".join(f"<li><a href='/{i}'>Other page {i}</a></li>" for i in range(8)) + "</ul></div>"
TEASERS = "".join(f"<article><h2>Story {i}</h2><p>Read more in part {i}.</p></article>" for i in range(6))


@pytest.mark.parametrize("page", [
    f"<body>{LINKS}<div><h1>The mill</h1>{PROSE}</div><div>All rights reserved</div></body>",
    f"<body><div><h1>The mill</h1>{PROSE}</div><section>{TEASERS}</section></body>",
    f"<body><article><h1>The mill</h1>{PROSE}{LINKS}<div>Print this page</div></article></body>",
], ids=["no article", "teaser articles", "links inside the article"])
def test_ratios_select_the_text(page):
    assert main_text(page) == WANTED


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><nav>Home</nav>{}</body>",
    "<body><article class='post category-social'>{}</article><div class='social'>Follow us, now.</div></body>",
    "<body><form action='/'><div class='menu'>Home, start</div><div>{}</div></form></body>",
], ids=["body", "article", "form"])
def test_names_and_forms_around_the_text_keep_it(page):
    assert main_text(page.format(f"<h1>The mill</h1>{PROSE}")) == WANTED


def test_lists_in_the_text_stay():
    page = f"<main>{PROSE}<h2>Needed</h2><p>{TEXT[0]}</p><ul><li>flour</li><li>salt</li></ul></main><footer><ul><li>Imprint</li></ul></footer>"
    assert main_text(page).endswith("flour\n\nsalt")


@pytest.mark.parametrize("part,text", [
    ("<blockquote>So it goes</blockquote>", "So it goes"),
    ("<pre>x = 1</pre>", "x = 1"),
    ("<figure><img src='a.png'><figcaption>The dam</figcaption></figure>", "The dam"),
    ("<div>In short</div>", "In short"),
    ("<section><p>Yes</p></section>", "Yes"),
    ("<p class='related'>A related matter</p>", "A related matter"),
    ("<ul><li>flour from the mill</li><li><a href='/s'>salt</a></li></ul>", "flour from the mill\n\nsalt"),
    ("<h2>Then</h2><div class='ad'>Buy now!</div><p>More</p>", "Then\n\nMore"),
], ids=["quote", "code", "caption", "short division", "short section", "named paragraph", "linked item", "advert under heading"])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<div><div>{}</div></div>"])
def test_everything_in_the_article_stays(part, text, around):
    half = "".join(f"<p>{t}</p>" for t in TEXT[:3])
    rest = "".join(f"<p>{t}</p>" for t in TEXT[3:])
    want = [*(t.strip() for t in TEXT[:3]), text, *(t.strip() for t in TEXT[3:])]
    page = f"<body><nav>Home</nav>{around.format(half + part + rest)}<footer>Imprint, 2026.</footer></body>"
    assert main_text(page) == "\n\n".join(want)


@pytest.mark.parametrize("name", ["id='discussion'", "class='replies'", ""])
def test_reader_comments_after_the_article_go(name):
    said = "".join(f"<div><p>I saw it too, {i} years ago, and it was just as bad as they say.</p></div>" for i in range(6))
    assert main_text(f"<body><article><h1>The mill</h1>{PROSE}</article><section {name}>{said}</section></body>") == WANTED


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<div><p>x", "</p>", "<div></b></section>", "<!-- ", "<a 'x \"y ", "<p title=\"", "<title>"])
def test_long_broken_pages_take_linear_time(piece):
    """A megabyte of tags that are never closed."""
    start = time.perf_counter()
    main_text("<div>" * 1000 + piece * (10**6 // len(piece)))
    assert time.perf_counter() - start < 8
