"""Pages whose markup only looks as if it marked no main text (all pages are made up)."""

from __future__ import annotations

import pytest

from monsoon.llm.page_text import page_blocks

STORY = "The long story of a small town by the river, told in many words. " * 5
P = f"<p>{STORY}</p>"
CASES = {
    "form around the page": (f'<form id="aspnetForm"><div class="nav">Home</div><div><h1>Town</h1>{P}</div><form class="search">Find</form></form>', ["Town", STORY]),
    "hidden overflow": (f'<div style="overflow: hidden !important">{P}</div>', [STORY]),
    "hidden on small screens": (f'<main class="flex hidden md:block">{P}</main>', [STORY]),
    "words of a paragraph's subject": (f'<article>{P}<p class="related-work">Related work.</p><p class="notification-theory">Theory.</p></article>', [STORY, "Related work.", "Theory."]),
    "hidden elements": (f'<div hidden>a</div><i class="x" hidden="">b</i><div style="color:red; display: none">c</div><p data-x=1 aria-hidden="true">d</p>{P}', [STORY]),
}


@pytest.mark.parametrize("name", CASES)
def test_the_article_stays(name):
    page, expected = CASES[name]
    assert [text for _, text in page_blocks(f"<html><body>{page}</body></html>")] == [text.strip() for text in expected]


def test_unclosed_elements_take_little_memory():
    blocks = page_blocks("<div>" * 100_000 + "deep" + P)
    assert [text for _, text in blocks] == ["deep", STORY.strip()]
    assert max(len(path) for path, _ in blocks) < 5_000
