"""Raw export files and lines: the three ways to write a text, headers per file, and values that can't be read."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from liftlens.operators import corrections
from liftlens.plans import jobs
from liftlens.session import new_run_dir
from liftlens.sources import curated
from liftlens.sources.tables import read_table

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]
FIELDS = [
    ("a,b", ["a", "b"]),
    (r'"say \"hi\", you",x', ['say "hi", you', "x"]),
    ('"say ""hi"", you",x', ['say "hi", you', "x"]),
    (r"say \"hi\"\, you,x", ['say "hi", you', "x"]),
    (r'"C:\\x",C:\\x', ["C:\\x", "C:\\x"]),
    (',"", x ,', [None, "", " x ", None]),
    ("", [None]),
    ('"open,x', ['"open', "x"]),
    ("cut\\", []),
    ('"' + '""a,' * 5000 + '",z', ['"a,' * 5000, "z"]),
    ('\\"a\\,' * 5000 + ",z", ['"a,' * 5000, "z"]),
]


def _write(folder, audience, source, day, lines):
    path = folder / audience / source
    path.mkdir(parents=True, exist_ok=True)
    with gzip.open(path / f"{day:%Y%m%d}.csv.gz", "wt", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


@pytest.fixture
def export_files(tmp_path):
    """Files made up for the test, with deliberately broken lines among them."""
    first = ["ts,user_id,partner_event,event_value,revenue_eur,new_column"]
    first += [r'2024-03-01 10:00:00,u1,purchase,"{\"a\": \"1,5\"}",5,x', '2024-03-01 10:00:01,u2,purchase,"{""a"": 1}",6.0,x']
    first += [r"2024-03-01 10:00:02.123456, u3 ,purchase,{\"a\": \"1\,5\"},,", "", "2024-03-01 10:00:03,u4,purchase,,4 EUR,x"]
    first += ["2024-03-01 10:00:04,u5,purchase,a,b,7,x", "2024-03-01 10:00:05,u6,purchase", "2024,u7,purchase,,7,x", "2024-02-30 10:00:00,u8,purchase,,7,x", "2024-03-01 10:00:06+02:00,u9,purchase,,7,x"]
    _write(tmp_path, "aud one", "attributions", DAYS[0], first)
    second = ["\ufeffappsflyer_deduplicated,revenue_eur,event_value,partner_event,user_id,ts", "True,8,,purchase,v1,2024-03-02 10:00:00", "maybe,8,,purchase,v2,2024-03-02 10:00:00"]
    _write(tmp_path, "aud one", "attributions", DAYS[1], second)
    _write(tmp_path, "aud one", "attributions", DAYS[2], second[:1])
    _write(tmp_path, "aud one", "attributions", DAYS[3], ["user_id,ts,revenue_eur", "w1,2024-03-04 10:00:00,5"])
    return tmp_path.as_uri().replace("file://", "file:")


def _split(line):
    """The same splitting, character by character."""
    fields, text, quoted, i = [], "", False, 0
    while i < len(line):
        if line[i] == "\\":
            text, i = text + line[i + 1 : i + 2], i + 1
        elif quoted and line[i : i + 2] == '""':
            text, i = text + '"', i + 1
        elif line[i] == '"':
            quoted = not quoted
        elif line[i] == "," and not quoted:
            fields, text = [*fields, text], ""
        else:
            text += line[i]
        i += 1
    return [*fields, text]


def _readable(names, fields):
    if len(names) != len(fields):
        return False
    row = dict(zip(names, fields, strict=True))
    try:
        dt.datetime.fromisoformat(row["ts"])
        return all(float(row.get(c) or 0) == int(float(row.get(c) or 0)) for c in ("cost_eur", "revenue_eur", "campaign_id"))
    except ValueError:
        return False


def test_corrections_equal_a_character_by_character_parser(spark, data_dir):
    root = f"{data_dir}/odd"
    target = new_run_dir(spark, "test_corrections")
    raw = jobs.raw_marks(spark, root), jobs.raw_attributions(spark, root)
    curated.curate_incremental(spark, *raw, target)
    before = {s: curated.read_current(spark, target, s).collect() for s in corrections.AMOUNTS}
    corrected = read_table(spark, root, "corrected_exports")
    expected = {}
    for r in corrected.collect():
        day = expected.setdefault((r.audience, r.source, r.export_date), [0, 0, 0])
        if r.line is None:
            continue
        names, fields = r.header.split(","), _split(r.line)
        if not _readable(names, fields):
            day[2] += 1
            continue
        row = dict(zip(names, fields, strict=True))
        kept = row["ab_test_group"] in ("test", "control") if r.source == "marks_and_spend" else row["partner_event"] == "purchase"
        if kept and len(row["user_id"]) == 36:
            day[0] += 1
            day[1] += int(float(row[corrections.AMOUNTS[r.source]] or 0))
    for _ in range(2):  # A second run changes nothing.
        found = {(r.audience, r.source, r.export_date): r for r in corrections.apply_corrections(target, corrected).collect()}
        assert {k: (r.new_rows, round(r.new_amount * 1e6), r.rejected) for k, r in found.items()} == {k: tuple(v) for k, v in expected.items()}
    for source, rows in before.items():
        after = curated.read_current(spark, target, source).collect()
        untouched = [sorted((r for r in rs if (r.audience, source, r.export_date) not in expected), key=str) for rs in (rows, after)]
        assert untouched[0] == untouched[1] and len(after) == len(untouched[1]) + sum(v[0] for k, v in expected.items() if k[1] == source)
