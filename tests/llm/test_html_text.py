import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelback.llm.html_text import main_text
from parcelback.llm.jobs import page_texts
from tests.llm.support import collect_by_id, generate_prose, read_table_rows

# All pages below are synthetic.
A, B, C, NOISE = (" ".join(generate_prose(seed, 45).split()) for seed in range(4))
LINKS = "".join(
    f'<li><a href="/{n}">A link to another page, number {n}</a></li>' for n in range(9)
)
STORY = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>Ok.</p><p>{C}</p>"
TEXT = f"Title\n{A}\n{B}\nOk.\n{C}"
REPLIES = f"<article><p>{NOISE}</p><p>{NOISE}</p></article>" * 8
TAG_SOUP_PATTERN = (
    r"</?(p|li|ul|td|tr|a|b|div|svg|html|article|br)( hidden)?/?>|[<&!\[;#x ]+"
)
BODY = f"<p>{A}</p><p>{B}</p><p>Ok.</p><p>{C}</p>"


def thread(n_posts: int, tag: str = "div") -> str:
    return "".join(
        f"<{tag}><p><a href=/{n}>reader {n}</a> wrote:</p><p>{NOISE}</p></{tag}>"
        for n in range(n_posts)
    )


LAYOUTS = {
    "bare": STORY,
    "unnamed boxes": f"<div><ul>{LINKS}</ul></div><div><div>{STORY}</div><div><ul>{LINKS}</ul></div></div><div>© X",
    "furniture": f"<header><h1>Site</h1></header><main>{STORY}</main><aside><p>{NOISE}</p></aside><footer>{NOISE}",
    "long comments": f'<div class="post">{STORY}</div><section id="userComments">{REPLIES}</section>',
    "unnamed comments": f'<div>{STORY}</div><div>{f"<div><b>A reader</b><p>{NOISE}</p></div>" * 4}</div>',
    "named after adverts": f'<div class="page ads-enabled">{STORY}</div>',
    "comments inside": f'<article>{STORY}<div class="comment-body">{REPLIES}</div></article>',
    "clutter inside": (
        f'<article>{STORY}<div class="ad">{NOISE}</div><ul>{LINKS}</ul><form><p>{NOISE}</p><input></form>'
        f'<p hidden>x</p><div style="display: none">y</div><script>"</p>"</script><!-- <p>z</p> --></article>'
    ),
    "own header": f"<article>{STORY.replace('<h1>Title</h1>', '<header><h1>Title</h1></header>')}</article>",
    "page in a form": f'<form><div class="sidebar-left"><div>{STORY}</div><div class="sidebar">{NOISE}</div></div>',
    "split by an advert": (
        f'<div><h1>Title</h1><div class="c"><p>{A}</p><p>{B}</p></div><div class="promo">{NOISE}</div>'
        f'<div class="c"><p>Ok.</p><p>{C}</p></div></div>'
    ),
    "sections": f"<article><h1>Title</h1><section><p>{A}<p>{B}</section><section><p>Ok.<p>{C}</section></article>",
    "table layout": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>© X</table>",
    "line breaks": f"<div class='menu'>Home</div><div>Title<br>{A}<br><br>{B}<br/>Ok.<br>{C}",
    "deep": "<div>" * 5000 + STORY,
    "long unnamed thread": f"<div>{STORY}</div><div>{thread(40)}</div>",
    "thread as a list": f"<div>{STORY}</div><ol>{thread(14, 'li')}</ol>",
    "thread after an article": f"<article>{STORY}</article><section>{thread(30)}</section>",
    "thread of articles": f"<div>{STORY}</div><section>{thread(3, 'article')}</section>",
    "thread of sibling articles": f"<main><article>{STORY}</article>{thread(3, 'article')}</main>",
    "thread inside the article": f"<article>{STORY}<section>{thread(3, 'article')}</section></article>",
    "comments under a heading": f"<div>{STORY}<section><h2>2 comments</h2><p>{NOISE}<p>{NOISE}</section></div>",
    "teaser as the only article": f"<div>{STORY}</div><div><article><h3><a href=/x>More</a></h3><p>{NOISE}</article>",
    "names run together": f"<div>{STORY}<div id=cookiebar>{NOISE}</div><div class=adbox>{NOISE}</div></div>",
    "other attributes": f"<div>{STORY}<div itemprop=comment>{NOISE}</div><div aria-label=Advertisement>{NOISE}</div>",
    "wrapper outweighed by comments": f"<div class=sidebar-right>{STORY}</div><div class=comments>{thread(20)}</div>",
    "form outweighed by the footer": f"<form><div>{STORY}</div></form><footer>{thread(20)}</footer>",
    "article open for comments": f"<article class='post comments-open'>{STORY}</article><div>{thread(20)}</div>",
    "wrapped paragraphs": f"<div>{STORY.replace('<p>', '<div><div><p>').replace('</p>', '</p></div></div>')}</div>",
    "headline in a box": f"<div><div class=top><h1>Title</h1></div><div class=rest>{BODY}</div></div>",
    "lead in a box": f"<div><h1>Title</h1><div class=lead><p>{A}</div><div class=body><p>{B}<p>Ok.<p>{C}</div></div>",
    "unnamed masthead": f"<div><h1><a href=/>Site</a></h1></div><div>{STORY}</div><p>© 2020 Site</p>",
    "site name beside the article": f"<h1>Site</h1><article>{STORY}</article>",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_each_layout(name):
    assert (
        main_text(f"<html><head><title>Site</title></head><body>{LAYOUTS[name]}")
        == TEXT
    )


def test_preserves_labelled_list_inside_article():
    steps = "".join(f"<li><p>Step {n}</p><p>{NOISE}</p></li>" for n in (1, 2))
    assert (
        main_text(f"<div>{STORY}<ol>{steps}</ol></div>")
        == f"{TEXT}\nStep 1\n{NOISE}\nStep 2\n{NOISE}"
    )


def test_header_only_page_returns_empty_text():
    assert (
        main_text(
            "<div class=header><h1>Site</h1><p>All the news.</p></div><div class=post></div>"
        )
        == ""
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p>  a&amp;lt;b &#x1F600;\n\t<b>bo</b>ld <a href=x>link</a> 1 < 2</p><ul><li>one<li>two<a hr"
    assert main_text(page) == "a&lt;b 😀 bold link 1 < 2\none\ntwo"


@pytest.mark.parametrize(
    "page",
    ["", "<html></html>", f"<nav>{A}</nav><footer>{B}</footer>", f"<ul>{LINKS}</ul>"],
)
def test_page_without_article_returns_empty_text(page):
    assert main_text(page) == ""


@settings(max_examples=800, deadline=None)
@given(st.lists(st.from_regex(TAG_SOUP_PATTERN, fullmatch=True)))
def test_malformed_html_produces_normalized_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extracts_exact_article_text_from_sample_pages(spark, small_dir):
    extracted = collect_by_id(page_texts(spark, small_dir), "page_id")
    for page in read_table_rows(small_dir, "pages"):
        blocks = re.split(
            r"</?(?:p|h1|b|br)>",
            re.search("(?s)<article>(.*)</article>", page["html"])[1],
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert extracted[page["page_id"]][1:] == (page["url"], text, len(text))
