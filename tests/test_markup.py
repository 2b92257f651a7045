"""Tests for parsing a single HTML page. All markup is synthetic, and much of it is deliberately malformed."""

import time
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.functions.markup import _PageParser, parse_page
from sunledger.operators.pages import classify_fetches, extract_timed_links
from sunledger.schemas import CRAWL_PAGES
from tests import brute_force
from tests.tables import assert_same_rows, create_df

HEADER = "<table id=tb><tr><td>title<tr><th>Date"


@pytest.mark.parametrize(
    ("rows", "cells"),
    [
        (
            "<tr><td><b>9kWh</b> est.</td><td></td><td> a&amp;b&nbsp;</td></tr>",
            [["9kWh", None, " a&b\xa0"]],
        ),
        ("<TR CLASS='e'><TD>1<Td>2<tr><td>3", [["1", "2"], ["3"]]),
        ('<tr><td><img alt="a > b">Fine<td><img alt="<td>">x', [["Fine", "x"]]),
        ("<tr><th>skipped<td><!-- <td>no -->yes<td>1 < 2", [["yes", "1 < 2"]]),
        (
            "<tr><td><table><tr><td>inner</td></tr></table><td>outer",
            [["inner", "outer"], ["inner"]],
        ),
        (
            "<tr><td></td>between<td>b</td></tr></table><table><tr><td>other table",
            [[None, "b"]],
        ),
    ],
)
def test_cell_text_is_the_first_text_node(rows, cells):
    assert parse_page(HEADER + rows)["data_rows"] == cells


@pytest.mark.parametrize(
    ("html", "href"),
    [
        ('<a href="?a=1&amp;p=2">Next &raquo;</a><a href="?p=3">Next</a>', "?a=1&p=2"),
        ("<A HREF=?p=2&copy=1> The Next One", "?p=2&copy=1"),
        ("<a>Next</a>", ""),
        ('<table><tr><td><a href="x">Next Door</a></td></tr></table>', "x"),
        ('<a href="x"><i>Back</i>Next</a>', "x"),
        (
            '<a href="x">next</a><a href="x"><i>Next</i></a><a href="x">To<br>Next</a><span>Next</span>',
            None,
        ),
        ("<!-- <a href=x>Next</a> --><script>'<a href=x>Next</a>'</script>", None),
        (
            '<table><tr><td>Next day</td><td><a href="x">&#78;e&#1;xt</a></td></tr></table><a href=y>Next',
            "x",
        ),
        ("<b><a href=x></b>Next<a href=y></b>Next", "y"),
        ("<a href=x><table><tr><td>Next</td></tr></table>Next", "x"),
        ('<a href=x title="> Next">Back</a>Next<a href=y>Next', "y"),
        ("", None),
    ],
)
def test_extracts_next_link(html, href):
    assert parse_page(html)["next_href"] == href
    assert parse_page(html, ["next_href"]) == {"next_href": href}


@pytest.mark.parametrize(
    ("pager", "href", "opened"),
    [('<a href="?p=2">Next</a>', "?p=2", ["a"]), ("", None, [])],
)
def test_parsing_only_next_link_skips_other_elements(pager, href, opened):
    html = (
        HEADER
        + '<tr><td><a href="#">1/1/21</a></td><td>Next week</td></tr>' * 30
        + f"</table><div>{pager}</div>"
    )
    with patch.object(
        _PageParser, "start", autospec=True, side_effect=_PageParser.start
    ) as mock_start:
        assert parse_page(html, ["next_href"]) == {"next_href": href}
    assert [call.args[1] for call in mock_start.call_args_list] == opened


def test_link_extraction_handles_null_empty_and_duplicate_pages(spark):
    url = "list.jsp?sid=1"
    link = '<a href="?sid=1&p=2">Next</a>'
    pages = [(url, link), (url, link), (url, None), (url, ""), (None, link)]
    fetches_df = create_df(
        spark,
        CRAWL_PAGES,
        [{"crawl_id": 1, "url": url, "html": html} for url, html in pages],
    )
    expected = [
        *[(url, True, f"{url}&p=2")] * 2,
        (url, False, None),
        (url, True, None),
        (None, True, None),
    ]
    assert_same_rows(
        extract_timed_links(classify_fetches(fetches_df)).select(
            "url", "has_html", "next_url"
        ),
        expected,
    )


def test_ladder_link_is_first_child_element():
    html = """<table><tr class="o2 mine"><td>1<td><img src=x><a href=a>A</a><td>by <a href=b><b>x</b>B</a><td> Land
        <tr class=e2><td>2<td>no link<tr class=e22><td><a href=c>C</a></table>"""
    first_row, second_row = parse_page(html)["ladder_rows"]
    assert (first_row["name"], first_row["href"], first_row["country"].strip()) == (
        "B",
        "b",
        "Land",
    )
    assert second_row == {"name": None, "href": None, "country": None}


def test_form_values_come_from_direct_child_inputs_of_second_cells():
    html = """<input value=search><table><tr><td><input value=first><td><input value="a&quot;"><input value=''>
        <tr><td>x<td><input readonly><tr><td>x<td><div><input value=nested></div><INPUT VALUE=b value=c></table>"""
    assert parse_page(html)["form_values"] == ['a"', "", "b"]


def test_extracts_coordinates_from_map_script():
    html = "<script>x = {center: [1, 2]}</script><script>var mymap = L.map('m', {center:[-3.5,\n4]})</script>"
    page = parse_page(html)
    assert (page["latitude_text"], page["longitude_text"]) == ("-3.5", "4")


INLINE = st.sampled_from(
    [
        *(
            "",
            "text",
            " ",
            "Next",
            "&pound;5",
            "<br>",
            "<!-- note -->",
            "<b>bold</b>",
            "<b>open",
            "<i></i>",
        ),
        *(
            '<a href="?p=1">Next</a>',
            '<A href="list.jsp?sid=1">name</A>',
            "<a href='#'><i>Next</i></a>",
        ),
        *(
            '<input value="v">',
            "<input>",
            '<img alt="a > b">',
            "<script>var a = '<td>';</script>",
        ),
    ]
)


def html_tables(cell_content):
    def elements(start_tags, children, end_tags, max_children):
        return st.tuples(
            st.sampled_from(start_tags),
            st.lists(children, max_size=max_children).map("".join),
            st.sampled_from(end_tags),
        )

    cells = elements(
        ["<td>", "<td>", "<TD align=left>", "<th>"], cell_content, ["</td>", ""], 2
    ).map("".join)
    rows = elements(
        ["<tr>", '<tr class="e">', "<TR class='x e2'>"],
        cells,
        ["</tr>", "</tr>\n", ""],
        4,
    ).map("".join)
    return elements(
        ["<table>", '<table id="tb">', "<table ID=tb><tbody>"], rows, ["</table>"], 5
    ).map("".join)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(html_tables(st.one_of(INLINE, INLINE, INLINE, html_tables(INLINE))))
def test_parser_matches_dom_reference_implementation(html):
    assert parse_page(html) == brute_force.read_page(html)
    assert parse_page(html, ["next_href"]).items() <= parse_page(html).items()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        INLINE
        | st.sampled_from(
            [*"<>/\"'=&", "<tr>", "<td>", "</td>", "</table>", HEADER, "<a", "<!--"]
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    assert set(parse_page("".join(fragments))) >= {"data_rows", "next_href"}
    assert (
        parse_page("".join(fragments), ["next_href"]).items()
        <= parse_page("".join(fragments)).items()
    )


@pytest.mark.parametrize(
    "piece",
    [
        '<a b="',
        "<!--",
        "<script>",
        "<b>",
        "<b></i>",
        "<tr><td><b>x",
        "<td>",
        "9",
        "<table><td><a>",
    ],
)
def test_parses_pathological_input_in_linear_time(piece):
    start_time = time.process_time()
    parse_page("<p>&#" + piece * 50_000)
    parse_page("<p>&#" + piece * 50_000 + "Next", ["next_href"])
    assert time.process_time() - start_time < 5
