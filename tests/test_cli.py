"""The command line runs a named query and refuses unknown ones."""

from __future__ import annotations

import pytest

from reviewlens.__main__ import main


def test_named_query_prints_rows(spark, data_root, capsys):
    main(["query", "report_customer_activity", "--data", f"{data_root}/sf0.001", "--show", "5"])
    out = capsys.readouterr().out
    assert "reviews_per_customer" in out and "sort_order" in out


def test_unknown_query_is_refused(spark, data_root):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", f"{data_root}/sf0.001"])
