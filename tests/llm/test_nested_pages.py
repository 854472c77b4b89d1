"""Pages that hold formulas, stray end tags or very deeply nested elements."""

from __future__ import annotations

from feedpulse.llm import html_text


def test_formulas_stay_in_their_line():
    page = "<p>Let <math><mi>x</mi><mo>=</mo><msup><mn>2</mn><mi>n</mi></msup></math> be even.</p><p>Then</p>"
    assert [b.text for b in html_text.blocks(page)] == ["Let x=2n be even.", "Then"]


def test_end_tags_close_up_to_their_own_start_tag_only():
    found = html_text.blocks("<div class=a><section>one</aside>two</div>three<div class=a><section>four")
    assert [b.text for b in found] == ["one", "two", "three", "four"]
    assert found[0].above == found[1].above == found[3].above != found[2].above == 0


def test_deeply_nested_pages_are_read_whole():
    found = html_text.blocks("<div><section>text " * 100_000 + "</section>" * 100_000 + "end")
    assert len(found) == 100_001 and found[-1].text == "end"
