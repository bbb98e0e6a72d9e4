"""Which parts of a page are its main text."""

from __future__ import annotations

import pytest

from sensorlake.llm.main_text import main_text

# Made-up pages.
LONG = "The river rose again, slowly, and the town, as ever, waited for the morning. " * 4
BODY = f"<p>{LONG}</p><p>{LONG}</p>"
TEXT = f"{LONG}{LONG}".strip()


@pytest.mark.parametrize("page", [
    '<div class="content with-sidebar">%s<div class="sidebar"><p>Other news, shortly.</p></div></div>',
    '<main id="search-results">%s</main>',
    '<form action="/"><div>%s</div><div class="newsletter"><p>Your mail, please.</p></div></form>',
    '<div class="has-comments"><article>%s</article><div class="comments"><article><p>First!</p></article></div></div>',
])
def test_wrappers_with_unlucky_names_keep_the_article(page):
    assert main_text(f"<html><body><nav>Home</nav>{page % BODY}</body></html>") == TEXT


@pytest.mark.parametrize("page", [
    "<article><h2>One</h2>%s</article><article><h2>Two</h2><p>%s</p></article>",
    "<div><h2>One</h2>%s</div><div><div><h2>Two</h2></div><p>%s</p></div>",
])
def test_all_articles_of_a_page_count(page):
    assert main_text(f"<html><body>{page % (BODY * 3, LONG)}</body></html>") == " ".join(
        ["One", *[TEXT] * 3, "Two", LONG.strip()])


def test_introduction_beside_the_body_and_a_box_inside_it():
    page = f"<div class='intro'><p>{LONG}</p></div><div>{BODY * 3}<div class='x'><span>Buy</span></div>{BODY}</div>"
    assert main_text(f"<html><body>{page}</body></html>") == " ".join([LONG.strip(), *[TEXT] * 4])


@pytest.mark.parametrize("part, text", [
    ("<table><tr><th>Day</th><th>Level</th></tr><tr><td>Monday</td><td>4 m</td></tr></table>", "Day Level Monday 4 m"),
    ("<section><h2>Recipe</h2><p>Two eggs</p><p>Some flour</p></section>", "Recipe Two eggs Some flour"),
    ("<div>We had to leave</div>", "We had to leave"),
    ("<div><pre><code>x = 1</code></pre></div>", "x = 1"),
    ("<ul><li><a href='/1'>First report</a></li><li><a href='/2'>Second report</a></li></ul>", "First report Second report"),
])
@pytest.mark.parametrize("element", ["article", "main"])
def test_short_parts_of_an_article_stay(element, part, text):
    page = f"<html><body><div>Shop</div><{element}>{BODY}{part}{BODY}</{element}><div>Buy</div></body></html>"
    assert main_text(page) == f"{TEXT} {text} {TEXT}"


@pytest.mark.parametrize("part, text", [
    ("<table><tr><td>Monday</td><td>4 m</td></tr></table>", "Monday 4 m"),
    ("<section><h2>Recipe</h2><p>Two eggs</p></section>", "Recipe Two eggs"),
])
def test_tables_and_sections_stay_without_an_article_element(part, text):
    assert main_text(f"<html><body><div>{BODY}{part}</div></body></html>") == f"{TEXT} {text}"


@pytest.mark.parametrize("menu", [
    "<div><a href='/'>Home</a> <a href='/about'>About</a></div>",
    "<ul><li><a href='/'>Home</a></li><li><a href='/about'>About</a></li></ul>",
    "<p><a href='/'>Home</a> | <a href='/about'>About</a></p>",
])
def test_menus_without_a_name_go(menu):
    assert main_text(f"<html><body>{menu}{BODY}{menu}</body></html>") == TEXT


def test_a_box_of_links_inside_an_article_goes():
    box = "<div><a href='/1'>More on rivers</a><a href='/2'>More on towns</a></div>"
    assert main_text(f"<html><body><article>{BODY}{box}{BODY}</article></body></html>") == f"{TEXT} {TEXT}"


def test_sources_at_the_end_of_an_article_stay():
    sources = "<p>See <a href='/1'>the first report</a> and <a href='/2'>the second report</a></p>"
    assert main_text(f"<html><body><article>{BODY}{sources}</article></body></html>") == (
        f"{TEXT} See the first report and the second report")


def test_anchors_are_no_links():
    assert main_text(f"<html><body><a name='top'><a name='start'>{BODY}</body></html>") == TEXT


def test_many_links_around_an_article_cost_it_nothing():
    links = "".join(f"<a href='/{i}'>Story number {i} of the day</a> " for i in range(200))
    page = f"<html><body><div>{links}</div><div>{BODY}<p>Two eggs</p></div><div>{links}</div></body></html>"
    assert main_text(page) == f"{TEXT} Two eggs"
