import shutil

from paysift.llm.token_totals import TokenTotals
from paysift.llm.tokens import TokenIds, default_ranks_file

SCHEMA = "source string, lang string, text string, change int, tokens string"


def test_changes_add_up_once(spark, work_dir, tmp_path):
    other = str(tmp_path / "other.tiktoken")
    shutil.copy(default_ranks_file(), other)
    totals, size = TokenTotals(spark, f"{work_dir}/totals"), len(TokenIds(default_ranks_file()).of("one two three"))
    assert totals.totals().count() == 0

    def commit(batch, rows, ranks_file=default_ranks_file()):
        return totals.commit(batch, spark.createDataFrame([(*row, "x") for row in rows], SCHEMA), ranks_file)

    def found():
        return {tuple(r)[:3]: tuple(r)[3:] for r in totals.totals().collect()}

    own = "byte_bpe_50k.tiktoken"
    first = [("a", "en", "one two three", 1), ("a", "en", "one two three", 1), (None, "de", None, 1), ("b", "en", "x", 1), ("b", "en", "y", None)]
    assert commit("1", first)
    expected = {("a", "en", own): (2, 2 * size, 26), (None, "de", own): (1, 0, 0), ("b", "en", own): (1, 1, 1)}
    assert found() == expected
    assert not commit("1", first)
    assert found() == expected
    assert commit("2", [("a", "en", "one two three", -1), ("a", "en", "", 1), ("b", "en", "x", -1)])
    assert commit("3", [])
    assert commit("4", [("a", "en", "x", 1)], other)
    assert found() == {("a", "en", own): (2, size, 13), (None, "de", own): (1, 0, 0), ("a", "en", "other.tiktoken"): (1, 1, 1)}


def test_sums_without_a_record_do_not_count(spark, work_dir):
    totals = TokenTotals(spark, f"{work_dir}/totals")
    rows = spark.createDataFrame([("a", "en", "x", 1, "x")], SCHEMA)
    assert totals.commit("1", rows, default_ranks_file())
    lost = spark.read.parquet(f"{work_dir}/totals/sums/*").selectExpr("* except (attempt)", "'lost' as attempt")
    lost.write.parquet(f"{work_dir}/totals/sums/lost")
    assert totals.totals().first()["tokens"] == 1
