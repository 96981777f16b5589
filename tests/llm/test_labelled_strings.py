"""Which strings the secret models learn from."""

from hitflow.llm import secrets


def test_identifiers_are_different_however_often_one_occurs(spark):
    names = [f"{a}{b}_identifier" for a in "abcdefgh" for b in "klmnopqrst"]
    texts = [(f"see {name} here",) for name in names] + [("see common_word here",)] * 500 + [(None,), ("",), ("short",)]
    docs = spark.createDataFrame(texts, "text string").repartition(7)

    def chosen(most):
        return [r["string"] for r in secrets.labelled_strings(docs, most=most).collect()]

    assert sorted(chosen(1000)) == sorted([*names, "common_word"])
    few = chosen(20)
    assert len(set(few)) == 20 and set(few) < set(chosen(40))
    assert secrets.labelled_strings(docs.limit(0)).count() == 0
