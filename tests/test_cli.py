"""End-to-end CLI tests that read and write files on disk. All film data is synthetic."""

import gzip

import pytest

from reeltag import cli
from reeltag.queries.registry import discover_queries
from tests.brute_force import generate_split_titles
from tests.helpers import read_part_lines, collect_sorted

TITLES = generate_split_titles(6, training=True) + generate_split_titles(
    2, training=False
)
GENRE_PROFILES = [
    ("War", "tanks roll in", "battle", "Roe, Sam"),
    ("Music", "a band plays", "song", "Doe, Zoë"),
]
FILMS = [
    (title, *GENRE_PROFILES[index % 2])
    for index, title in enumerate([*TITLES, "Unlabelled"])
]
TRAINING_ARGS = ["--genres", "War,Music", "-i", "2"]
PERFECT_REPORT_LINES = [
    "War,0,0.000000,0,0.000000,0,0.000000,2,1.000000",
    "Music,0,0.000000,0,0.000000,0,0.000000,2,1.000000",
    "## Total: 2 of 2 (1.000000) movies completely correctly classified ##",
    "Total,0,0.000000,0,0.000000,0,0.000000,4,1.000000",
]


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def dumps(tmp_path):
    texts = {
        "plot": "".join(
            f"MV: {title}\n\nPL: {plot}\n---\n" for title, _, plot, _, _ in FILMS
        ),
        "keywords": "".join(
            f"{title}\t\t{keyword}\n" for title, _, _, keyword, _ in FILMS
        ),
        "actors": "".join(
            f"{actor}\n\t\t{title}  [Lead]\n" for title, _, _, _, actor in FILMS
        ),
        "genres": "".join(f"{title}\t\t{genre}\n" for title, genre, *_ in FILMS[:-1]),
    }
    for name, text in texts.items():
        encoded = f"THE LIST\n========\n{text}".encode(
            "latin-1" if name == "actors" else "utf-8"
        )
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress(encoded))
    return {name: tmp_path / f"{name}.gz" for name in texts}


def test_prepare_then_classify_prints_report(run, dumps, tmp_path, capsys):
    for name, dump in dumps.items():
        run("prepare", name, dump, "-o", tmp_path)
    assert f"Doe, Zoë\t{TITLES[1]}" in read_part_lines(tmp_path / "lists" / "actors")
    input_args = [f"--{name}-file={tmp_path}/lists/{name}" for name in dumps]
    run("classify", *input_args, *TRAINING_ARGS, "--csv", "--strict", "-d")
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[2:] == PERFECT_REPORT_LINES
    assert sorted(line.split(":")[0] for line in stdout_lines[:2]) == sorted(
        TITLES[-2:]
    )


def test_classify_dumps_sweep_and_collate_write_reports_and_matrix(
    run, dumps, tmp_path
):
    dump_args = [f"--{name}-dump={path}" for name, path in dumps.items()]
    run("classify-dumps", *dump_args, *TRAINING_ARGS, "--csv", "-o", tmp_path)
    assert read_part_lines(tmp_path / "report") == PERFECT_REPORT_LINES
    run(
        "sweep",
        "--stored",
        tmp_path,
        *TRAINING_ARGS,
        "--counts=0,2",
        "-o",
        tmp_path / "sweeps" / "a",
    )
    assert read_part_lines(tmp_path / "sweeps" / "a" / "res2") == PERFECT_REPORT_LINES
    run("collate", tmp_path / "sweeps", "--counts=0,2", "-o", tmp_path / "matrix")
    matrix = read_part_lines(tmp_path / "matrix" / "combined" / "experiment=a")
    assert (len(matrix), matrix[2:4]) == (16, ["Music;1;0", "Music;0.500000;0.000000"])


def test_collates_runs_on_latin1_input_from_directories_or_bundled_files(run, tmp_path):
    for name, field_index in (("keywords", 3), ("genres", 1)):
        text = "".join(f"{film[0]}\t{film[field_index]}\té\n" for film in FILMS[:-1])
        (tmp_path / name).write_text(text, "latin-1")
    input_args = [f"--{name}-file={tmp_path}/{name}" for name in ("keywords", "genres")]
    input_args += [
        "--charset=keywords=ISO-8859-1",
        "--charset=genres=ISO-8859-1",
        "--views=keywords",
    ]
    sweep_dir = tmp_path / "e"
    run("classify", *input_args, *TRAINING_ARGS, "--csv", "-o", sweep_dir / "res2")
    for _ in range(2):
        run("bundle", sweep_dir)
    assert (sweep_dir / "res2.txt").read_text().splitlines() == PERFECT_REPORT_LINES
    (sweep_dir / "res4.txt").write_text((sweep_dir / "res2.txt").read_text())
    run("collate", sweep_dir, "--counts=2,4", "-o", tmp_path / "matrix")
    assert (
        read_part_lines(tmp_path / "matrix" / "combined" / "experiment=e")[6]
        == "Music;2;2"
    )


def test_analyse_parses_reports_into_typed_tables(spark, run, tmp_path):
    report_path = tmp_path / "sweeps" / "first" / "res5" / "part-0"
    report_path.parent.mkdir(parents=True)
    report_path.write_text("\n".join(PERFECT_REPORT_LINES))
    run(
        "analyse",
        tmp_path / "sweeps",
        "--genres=War,Music",
        "--only=runs,audit",
        "-o",
        tmp_path,
    )
    runs_df, audit_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("runs", "audit")
    )
    assert collect_sorted(runs_df, "genre", "iterations", "n_right") == [
        ("Music", 5, 2),
        ("War", 5, 2),
    ]
    assert collect_sorted(audit_df) == [("first", 5, 2, 2, "ok", 0)]


@pytest.mark.parametrize(
    ("name", "folders"),
    [
        ("genre_overlap", {"result"}),
        ("prepare_genre_dump", {"result", "lists", "quarantine"}),
    ],
)
def test_named_query_writes_results(spark, run, small_dir, tmp_path, name, folders):
    run("query", name, small_dir, "-o", tmp_path)
    assert {folder.name for folder in tmp_path.iterdir()} == folders
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted(result_df) == collect_sorted(
        discover_queries()[name](spark, small_dir)
    )


def test_merge_train_predict_assess_and_profile_end_to_end(spark, run, dumps, tmp_path):
    dump_args = [f"--{name}-dump={dumps[name]}" for name in ("keywords", "genres")]
    run("merge", *dump_args, "-o", tmp_path)
    model_dir = tmp_path / "model"
    run(
        "train",
        "--stored",
        tmp_path,
        *TRAINING_ARGS,
        "--views=keywords",
        "--hash=java",
        "-o",
        model_dir,
    )
    run("predict", "--stored", tmp_path, "--model", model_dir, "-o", tmp_path)
    predictions_df = spark.read.parquet(str(tmp_path / "predictions"))
    assert collect_sorted(predictions_df) == [("Unlabelled", 1, ["War"], ["War"])]
    run(
        "assess",
        "--stored",
        tmp_path,
        "--model",
        model_dir,
        "--only=heaviest_terms",
        "-o",
        tmp_path,
    )
    top_terms_df = spark.read.parquet(str(tmp_path / "heaviest_terms"))
    assert collect_sorted(top_terms_df, "genre", "term") == [
        ("Music", "song"),
        ("War", "battle"),
    ]
    run(
        "profile",
        "--stored",
        tmp_path,
        "--views=keywords",
        "--only=view_coverage",
        "-o",
        tmp_path,
    )
    coverage_df = spark.read.parquet(str(tmp_path / "view_coverage"))
    assert collect_sorted(coverage_df) == [("keywords", 8, 8), ("none", 8, 0)]


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["classify", "-s", "0"], "sampling rate"),
        (["classify", "-t", "1"], "training share"),
        (["classify", "--features", "plot,posters"], "unknown views"),
        (["prepare", "actors", "actors.list"], "--output"),
        (["prepare", "actors", "-o", "out"], "dump"),
    ],
)
def test_invalid_options_exit_with_error_message(run, capsys, words, complaint):
    with pytest.raises(SystemExit):
        run(*words)
    assert complaint in capsys.readouterr().err.splitlines()[-1]
