"""Round trips of the delimited triple format and the fact text format on odd values."""

from lexigraph.sources.facts_text import read_facts_text, write_facts_text

# Made-up values chosen to break naive delimited formats.
ODD = ["a,b", 'say "hi"', "line\nbreak", "", " lead", "trail ", "semi;colon", "tab\there", "back\\slash", "\\N", "ünï ✓", "\r\n"]


def test_facts_survive_text_lines(spark, tmp_path):
    rows = [(s, "p", o, d, lg) for s, o in zip(ODD, reversed(ODD)) for d, lg in ((None, None), ("xsd:string", None), (None, "EN"), ("", ""))]
    df = spark.createDataFrame(rows, "subject string, predicate string, object string, datatype string, lang string")
    path = str(tmp_path / "facts")
    write_facts_text(df, path)
    back = read_facts_text(spark, path)
    def key(r):
        return tuple("\0" if v is None else v for v in r)

    assert sorted((tuple(r) for r in back.collect()), key=key) == sorted(rows, key=key)
