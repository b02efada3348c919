"""Main text of pages: accuracy on pages the labeller never saw, and exact reading of odd markup."""

import re
from html import unescape

import numpy as np
import pytest

from tessera.llm import html_text as ht


@pytest.fixture(scope="module")
def pages(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")


@pytest.fixture(scope="module")
def labeller(pages):
    return ht.train(pages, sample_pages=120)


def test_composed_pages_of_other_layouts(labeller):
    described, labels = ht.examples([], 200, seed=77)
    right = np.concatenate(labeller.is_main(described)) == np.concatenate(labels)
    assert right.mean() > 0.985


def test_articles_come_out_whole(pages, labeller):
    """The pages of the table hold their text in one article, which plain patterns can cut out."""
    found = {r["page_id"]: r for r in ht.main_text(pages, labeller).collect()}
    same = 0
    rows = pages.collect()
    for row in rows:
        article = re.search("<article>(.*)</article>", row["html"], re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        same += found[row["page_id"]]["text"] == "\n".join(b for b in blocks if b)
        assert found[row["page_id"]]["n_chars"] == len(found[row["page_id"]]["text"])
    assert len(found) == len(rows) and same >= 0.98 * len(rows)


def test_blocks_of_odd_markup():
    texts = lambda html: [b.text for b in ht.read_blocks(html)]
    assert texts(None) == texts("") == texts("<p> &nbsp; </p><script>var a='</p>';</script><!-- x -->") == []
    assert texts("one <b>bo</b>ld&amp;\n\t more<br>line<p>two<p>three</div></p> four") == ["one bold& more line", "two", "three", "four"]
    assert texts("<title>no</title>a < b<table><tr><td>1<td>2</table><style>p{}</style>") == ["a < b", "1", "2"]
    assert len(texts("<p>x" * 20_000)) == len(texts("<div>x" * 20_000)) == 20_000


def test_odd_rows(spark, labeller):
    line = "A long text of many words, which goes on and on."
    long = f"<html><body><article>{f'<p>{line}</p>' * 5000}</article></body></html>"
    rows = [(1, None, None), (2, "u", ""), (3, "u", "\x00 <"), (None, "u", long), (4, "u", long), (4, "u", long)]
    made = spark.createDataFrame([(*r, "text", 7) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    found = sorted((r["page_id"] or 0, r["url"], r["n_chars"]) for r in ht.main_text(made, labeller).where("page_id <> 3 or page_id is null").collect())
    size = 5000 * (len(line) + 1) - 1
    assert [f for f in found if f[0] in (1, 2)] == [(1, None, 0), (2, "u", 0)]
    assert [f[0] for f in found] == [0, 1, 2, 4, 4] and all(f[2] == size for f in found if f[0] in (0, 4))


def test_no_pages(spark, pages):
    empty = pages.limit(0)
    assert ht.main_text(empty, ht.train(empty, layouts=20)).count() == 0
