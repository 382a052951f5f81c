"""Tests for the corpus query CLI."""

import pytest

from pedalpulse.llm.__main__ import main
from pedalpulse.llm.queries import read_corpus_table


def test_writes_query_result_as_parquet(spark, data_sets, output):
    main(["license_labels", data_sets["sf0.001"], str(output)], spark)
    documents = read_corpus_table(spark, data_sets["sf0.001"])
    assert spark.read.parquet(str(output)).count() == documents.count()


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out
