import re
from importlib.resources import files

from cohortspark.llm.corpus import read_table
from tests.compare import assert_rows, rows_of
from tests.llm.corpora import split_words


def test_readme_examples_run(spark, tiny_data, tmp_path):
    readme = (files("cohortspark.llm") / "README.md").read_text()
    namespace = {
        "spark": spark,
        "folder": str(tmp_path),
        "docs": read_table(spark, tiny_data, "documents"),
        "labels": read_table(spark, tiny_data, "labels"),
        "questions": read_table(spark, tiny_data, "benchmark"),
    }
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert 0.7 < namespace["harmless"].count() / namespace["docs"].count() < 1
    assert_rows(
        namespace["as_they_were"],
        rows_of(namespace["harmless"].select("doc_id", "text")),
    )
    assert namespace["best"].filter("rank = 10").count() > 0
    assert namespace["proven"].count() == namespace["docs"].count()
    toxic_df = namespace["docs"].join(namespace["harmless"], "doc_id", "anti")
    assert_rows(
        namespace["changes"],
        rows_of(toxic_df.selectExpr("source", "doc_id", "'removed'")),
    )
    assert (
        sum(len(split_words(row.text)) for row in namespace["training_text"].collect())
        == 10_000
    )
