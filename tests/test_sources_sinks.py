import json
from ticktally.sources.text import read_text_lines


def test_text_lines_keep_raw_text(spark, tmp_path):
    # made-up lines for the test
    (tmp_path / "in.txt").write_text("a b a\n\n   \nx\tY \n")
    rows = read_text_lines(spark, str(tmp_path / "in.txt")).orderBy("line_id").collect()
    assert [r.line for r in rows] == ["a b a", "", "   ", "x\tY "]
    assert len({r.line_id for r in rows}) == 4 and all(r.recv_ts for r in rows)


def test_text_file_stream(spark, tmp_path):
    from ticktally.sources.text import stream_text_lines
    from ticktally.streaming.runner import write_files

    src = tmp_path / "in"
    src.mkdir()
    # made-up lines for the test
    (src / "a.txt").write_text("one two\nthree\n")
    write_files(stream_text_lines(spark, str(src)), str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(r.line for r in got) == ["one two", "three"]
