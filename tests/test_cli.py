import json
from pathlib import Path

import pytest
from keepwell.settings import Settings


def test_example_settings_are_valid():
    assert (
        Settings.from_file(
            Path(__file__).parents[1] / "settings.example.json"
        ).raw.format
        == "csv"
    )
