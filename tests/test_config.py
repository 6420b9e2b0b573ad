import pytest

from reeltag import Hashing, RunOptions
from reeltag.config import get_view_subsets


@pytest.mark.parametrize(
    "changes",
    [
        {"views": ["plot", "posters"]},
        {"views": []},
        {"required_views": ["genres"]},
        {"sampling": 0},
        {"sampling": 1.01},
        {"sampling": float("nan")},
        {"train_share": 0},
        {"train_share": 1},
        {"iterations": -1},
        {"genres": []},
        {"genres": ["Drama", "Drama"]},
        {"genres": ["Total"]},
        {"genres": ["War, Peace"]},
        {"voting_rule": "loudest"},
    ],
)
def test_invalid_options_are_rejected(changes):
    with pytest.raises(ValueError):
        RunOptions(**changes)


@pytest.mark.parametrize("changes", [{"algorithm": "crc"}, {"bits": 0}, {"bits": 25}])
def test_invalid_hashing_is_rejected(changes):
    with pytest.raises(ValueError):
        Hashing(**changes)


def test_view_order_and_duplicates_are_ignored():
    assert RunOptions(views=["actors", "plot", "plot"]) == RunOptions(
        views=("plot", "actors")
    )


def test_needed_lists_include_selected_and_required_views():
    options = RunOptions(views=["actors"], required_views=["plot"])
    assert options.needed_lists == ("plot", "actors", "genres")


def test_view_subsets_are_named_in_canonical_order():
    assert list(get_view_subsets(["actors", "plot"])) == [
        "plot",
        "actors",
        "plot+actors",
    ]
