"""Loading by name with declared types."""

import pytest

from carepath.sources.loader import MissingTableError, read_table


def test_missing_table_names_table_and_folder(spark, tmp_path):
    with pytest.raises(MissingTableError) as err:
        read_table(spark, str(tmp_path), "encounters")
    assert "encounters" in str(err.value) and str(tmp_path) in str(err.value)


def test_declared_types(spark, sf001):
    df = read_table(spark, sf001, "encounters", ["Id", "START", "PATIENT"])
    assert dict(df.dtypes) == {"Id": "string", "START": "timestamp_ntz", "PATIENT": "string"}
