"""Pages whose tags nest without end. The pages are made up for the tests."""

from __future__ import annotations

from eventide.llm.html_extraction import main_text, match_trees, page_blocks, parse


def test_thousands_of_unclosed_sections_lose_no_text():
    html = "<body><nav>menu" + "<div>x" * 3 + "</nav>" + "".join(f"<div><p>line {k}</p>" for k in range(1500)) + "<aside>advert<div>more</div></aside>end"
    page = parse(html)
    assert main_text(page_blocks(page)) == "\n".join([*(f"line {k}" for k in range(1500)), "end"])
    assert match_trees(page, parse(html))[0] == sum(1 for _ in page.walk())
