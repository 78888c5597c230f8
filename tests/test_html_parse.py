"""HTML table reading on small pages that are made up for the test."""

import pandas as pd

from gaugeworks.sources import html_tables
from gaugeworks.sources.html_parse import _TOKENS, first_table

PLAIN = "<table><tr><th>c</th><th>t</th><th>v</th></tr><tr><td>7</td><td>01/01/2024 00:00:00</td><td>1.63</td></tr></table>"


def rows(html):
    table = first_table(html)
    return None if table is None else (table.width, table.data)


def test_plain_table():
    assert rows(PLAIN) == (3, [["7", "01/01/2024 00:00:00", "1.63"]])


def test_markup_variants_read_the_same():
    upper = "<HTML><BODY><TABLE BORDER=1><TR><TH>C&oacute;d.<TH>T<TH>V</TR><TR><TD><B>7</B><TD>01/01/2024 00:00:00<TD>1.63</TR></TABLE>"
    assert rows(upper) == rows(PLAIN)
    spaced = "<table><thead><tr><th>a</th><th>b</th><th>c</th></tr></thead><tbody>\n<tr>\n <td> 7 </td>\n <td>01/01/2024\n00:00:00</td><td>1.63</td></tr></tbody></table>"
    assert rows(spaced) == rows(PLAIN)


def test_entities_nbsp_and_br():
    html = "<table><tr><td>a&amp;b</td><td>x<br>y</td><td>&nbsp;</td></tr></table>"
    assert rows(html) == (3, [["a&b", "x y", ""]])


def test_header_written_with_td_is_data():
    html = "<table><tr><td>code</td><td>time</td><td>value</td></tr><tr><td>1</td><td>2</td><td>3</td></tr></table>"
    assert rows(html) == (3, [["code", "time", "value"], ["1", "2", "3"]])


def test_hidden_and_empty_tables_are_skipped():
    html = '<table style="display: none"><tr><td>menu</td></tr></table><table></table>' + PLAIN
    assert rows(html) == rows(PLAIN)


def test_only_first_table_and_nested_tables_ignored():
    legend = "<p>Legenda</p><table><tr><th>Sigla</th><th>Significado</th></tr><tr><td>NA</td><td>sem</td></tr></table>"
    assert rows(PLAIN + legend) == rows(PLAIN)
    nested = "<table><tr><td>1<table><tr><td>inner</td></tr></table></td><td>2</td><td>3</td></tr></table>"
    assert rows(nested) == (3, [["1", "2", "3"]])


def test_rowspan_colspan_and_short_rows():
    html = '<table><tr><td rowspan="2">A</td><td>t1</td><td>1</td></tr><tr><td>t2</td><td>2</td></tr><tr><td colspan="2">B</td></tr></table>'
    assert rows(html) == (3, [["A", "t1", "1"], ["A", "t2", "2"], ["B", "B", None]])


def test_unclosed_cells_and_rows():
    html = "<table><tr><td>1<td>2<td>3<tr><td>4<td>5<td>6</table>"
    assert rows(html) == (3, [["1", "2", "3"], ["4", "5", "6"]])


def test_tfoot_rows_are_data_and_widths_count_headers():
    html = "<table><thead><tr><th>a</th><th>b</th><th>c</th><th>d</th></tr></thead><tr><td>1</td><td>2</td><td>3</td></tr><tfoot><tr><td>f</td></tr></tfoot></table>"
    assert rows(html) == (4, [["1", "2", "3", None], ["f", None, None, None]])


def test_no_table_and_header_only():
    assert rows("<html><body><p>Nenhum dado</p></body></html>") is None
    assert rows("") is None
    assert rows("<table><thead><tr><th>a</th><th>b</th><th>c</th></tr></thead><tbody></tbody></table>") == (3, [])


def test_hidden_cells_are_dropped():
    html = '<table><tr><td>1<span style="display:none">x</span></td><td>2</td><td>3</td></tr></table>'
    assert rows(html) == (3, [["1", "2", "3"]])


def test_hidden_parts_around_and_inside_the_table():
    assert rows('<div style="display:none">' + PLAIN.replace("1.63", "9") + "</div>" + PLAIN) == rows(PLAIN)
    unclosed = "<table><tr><td>1<td style='display:none'>x<td>2<td>3</tr><tr><td>4<td>5<td hidden>y</tr><tr><td>6</table>"
    assert rows(unclosed) == (3, [["1", "2", "3"], ["4", "5", None], ["6", None, None]])
    row = "<table><tr hidden><td>a<td>b<tr><td>1<td><div hidden>x</td><td>2</table>"
    assert rows(row) == (3, [["1", "", "2"]])


def test_rows_without_cells_are_no_rows():
    assert rows(PLAIN.replace("<table>", "<table><tr></tr>").replace("</tr><tr>", "</tr><tr></tr><tr>")) == rows(PLAIN)


def test_layout_table_gives_way_to_the_first_inner_table_with_text():
    assert rows("<table><tr><td><table></table>" + PLAIN + "</td><td><table><tr><td>z</table></td></tr></table>") == rows(PLAIN)


def test_greater_sign_in_an_attribute():
    assert rows('<table><tr><td title="a>b">7<td title=\'>\'>8</table>') == (2, [["7", "8"]])


def test_odd_spans_neither_fail_nor_grow():
    spanned = lambda value: rows(f'<table><tr><td rowspan="{value}">A<td>1<tr><td>2<tr><td>3</table>')[1]
    for value in ("", "0", "\u00b2", "-2", "x3", "1"):
        assert spanned(value) == [["A", "1"], ["2", None], ["3", None]], value
    for value in (" +02px", "2"):
        assert spanned(value) == [["A", "1"], ["A", "2"], ["3", None]], value
    for value in ("2000000", "9" * 5000):
        assert spanned(value) == [["A", "1"], ["A", "2"], ["A", "3"]], value
    width, data = rows('<table><tr><td>1<td colspan="999999999999">B<td>2</table>')
    assert width == 1001 and set(data[0][1:-1]) == {"B"} and data[0][-1] == "2"
    assert rows(f"<table><tr><td>&#{'9' * 5000};</table>")[0] == 1


def test_a_batch_of_pages_is_parsed_a_few_at_a_time():
    row = "<tr><td>1</td><td>2</td><td>3</td></tr>"  # made up for the test
    pages = pd.DataFrame({"page_id": range(1000), "body": [f"<table>{row * 5}</table>"] * 1000})
    parsed = list(html_tables._parse_batches(iter([pages]), ["page_id"], None))
    assert max(len(p) for p in parsed) == 5 * html_tables.PAGES_AT_ONCE
    assert pd.concat(parsed)["page_id"].tolist() == [k for k in range(1000) for _ in range(5)]


def test_rows_of_bare_cells_are_read_in_one_step():
    row = "<tr><td>7</td> <td>01/01/2024\n00:00:00</td><td>1&amp;2</td></tr>\n"
    assert len(_TOKENS.findall(f"<table>{row * 50}</table>")) == 52
    assert rows(f"<table>{row * 2}</table>") == (3, [["7", "01/01/2024 00:00:00", "1&2"]] * 2)
    spanned = '<table><tr><td rowspan="2">A</td><td>t1</td></tr><tr><td>t2</td></tr></table>'
    assert rows(spanned) == (2, [["A", "t1"], ["A", "t2"]])
    hidden = f'<table><tr><td>1</td></tr><tr style="display:none">{row.replace("1&amp;2", "3")}</table>'
    assert rows(hidden) == rows(hidden.replace("<td>", "<td >"))
    assert rows(f"<div hidden><table>{row}</table></div>{PLAIN}") == rows(PLAIN)
