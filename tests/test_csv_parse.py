"""CSV parsing of landed bytes: dialect cases and sizes that must not exhaust the regex engine."""


from orderfeed.sources import csv_feed as P


def parse(spark, cases):
    df = spark.createDataFrame([(k, bytearray(v)) for k, v in cases.items()], "name string, content binary")
    return {r.name: r for r in P.parse_files(df).collect()}


def test_dialect(spark):
    # Made-up file contents.
    got = parse(spark, {
        "crlf_bom": b'\xef\xbb\xbfOrder No,Item\r\n1,"a,b"\r\n\r\n2,"say ""hi"""\r\n',
        "newline_in_field": b'h1,h2\n"two\nlines",x\n,,\n',
        "latin1": b"name\nJos\xe9\n",
        "short_and_wide": b"a,b,c\n1\n1,2,3,4\n",
        "na_tokens": b"a,b\nN/A,\nnull,NaN\n",
        "only_newline": b"\n",
        "unclosed": b'a\n"open\n',
        "inch_marks": b'size,item\n24" lamp,x\n3" pipe,"1"" nut"\n',
        "lone_cr": b"a,b\n1\rx,2\r\n3,4\n",
    })
    assert got["crlf_bom"].raw_header == ["Order No", "Item"] and got["crlf_bom"].header == ["OrderNo", "Item"]
    assert got["crlf_bom"].rows == [["1", "a,b"], ["2", 'say "hi"']]
    assert got["newline_in_field"].rows == [["two\nlines", "x"], [None, None, None]]
    assert got["latin1"].encoding == "ISO-8859-1" and got["latin1"].rows == [["José"]]
    assert got["short_and_wide"].rows == [["1"], ["1", "2", "3", "4"]] and got["short_and_wide"].malformed
    assert got["na_tokens"].rows == [[None, None], [None, None]]
    assert got["inch_marks"].rows == [['24" lamp', "x"], ['3" pipe', '1" nut']] and not got["inch_marks"].malformed
    assert got["lone_cr"].rows == [["1\rx", "2"], ["3", "4"]]
    assert got["only_newline"].raw_header is None
    assert got["unclosed"].malformed and not got["crlf_bom"].malformed


def test_large_fields_and_records(spark):
    # Made-up contents sized well past what a recursive regex match could take.
    got = parse(spark, {
        "escaped_quotes": b'a,b\n"' + b'""' * 50000 + b'",x\n',
        "long_field": b'a,b\n"' + b"line\n" * 100000 + b'",x\n',
        "wide": b",".join([b"h"] * 50000) + b"\n" + b",".join([b"v"] * 50000) + b"\n",
        "many": b"a,b\n" + b"1,2\n" * 100000,
    })
    assert got["escaped_quotes"].rows[0][0] == '"' * 50000
    assert len(got["long_field"].rows[0][0]) == 500000
    assert len(got["wide"].raw_header) == 50000 and len(got["wide"].rows[0]) == 50000
    assert len(got["many"].rows) == 100000
    assert not any(r.malformed for r in got.values())


