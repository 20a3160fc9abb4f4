"""Files of many XML records: splits, broken records, inline markup.  All records are made up for the test."""

from lexigraph.sources import xml_files as X


def article(pmid, title="A <i>title</i> &amp; more", abstract="<AbstractText>one</AbstractText><AbstractText>t<b>w</b>o</AbstractText>", version="2"):
    return (f'<PubmedArticle Status="x"><MedlineCitation><PMID Version="{version}">{pmid}</PMID><Article><Journal><Title>J</Title></Journal>'
            f"<ArticleTitle>{title}</ArticleTitle><Abstract>{abstract}</Abstract></Article></MedlineCitation></PubmedArticle >")


def test_broken_records_harm_no_neighbour(spark, tmp_path):
    cut = article(3)[:150]
    plain = "<PubmedArticle><MedlineCitation/></PubmedArticle>"
    records = [article(1), cut, article(2, abstract=""), article(4).replace("</Journal>", ""), article(5, version="1.0"), plain, article(1), cut]
    text = '<?xml version="1.0"?>\n<!DOCTYPE PubmedArticleSet>\n<PubmedArticleSet>\n' + "\n".join(records) + "\n</PubmedArticleSet>\n"
    (tmp_path / "set.xml").write_text(text)
    (tmp_path / "none.xml").write_text("<PubmedArticleSet></PubmedArticleSet>")
    (tmp_path / "last.xml").write_text(article("ü\r\n9") + cut)
    got = sorted(tuple(r) for r in X.read_articles(spark, str(tmp_path)).where("pmid is not null").collect())
    full = ("J", "A title & more", ["one", "two"])
    assert got == [("1", 2, *full), ("1", 2, *full), ("2", 2, *full[:2], []), ("5", None, *full), ("ü\n9", 2, *full)]
    assert X.read_articles(spark, str(tmp_path)).where("pmid is null").collect()[0].asDict() == dict(pmid=None, version=None, journal=None, title=None, sections=[])


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    rows = [article(i, abstract=f"<AbstractText>{'word é ' * (i % 50)}</AbstractText>") for i in range(3000)]
    (tmp_path / "set.xml").write_text("<PubmedArticleSet>" + "".join(rows) + "</PubmedArticleSet>")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        found = X.read_articles(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 5
        assert sorted(int(r["pmid"]) for r in found.collect()) == list(range(3000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_bioc_collection_files(spark, tmp_path):
    doc = '<document><id>{}</id><passage><infon key="type">title</infon><offset>0</offset><text>T &lt; {}</text><annotation/></passage></document>'
    (tmp_path / "c.xml").write_text("<collection><source>s</source>" + doc.format(1, 1) + doc.format(2, 2)[:60] + doc.format(3, 3) + "</collection>")
    got = [tuple(r)[1:] for r in X.read_bioc_files(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert got == [("1", 0, "title", 0, "T < 1", 1), ("3", 0, "title", 0, "T < 3", 1)]
