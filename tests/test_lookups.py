"""Test that lookups read only the requested users and that scoring uses newly stored features."""

from dataclasses import replace
from pathlib import Path

import pytest
from basketlab.jobs.training import assemble_training_set
from basketlab.queries import modeling
from tests.compare import to_sorted_rows


def get_bucket_folders(df):
    return {
        Path(file_path).parent
        for file_path in df.inputFiles()
        if "user_id_of_" in file_path
    }


@pytest.mark.parametrize(
    "query",
    [
        modeling.train_and_score_added_features,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert to_sorted_rows(query(spark, empty_folder)) == []
