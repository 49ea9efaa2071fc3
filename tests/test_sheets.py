"""Review sheets: what people read in the files is what the results say."""

import csv
import glob
import os

from termjury.operators.grades import review_sheet_rows
from termjury.schema import RESULT_SCHEMA
from termjury.sources.sheets import read_sheets, write_sheets

# Made up for the test: texts that careless CSV files lose.
TEXTS = [' "quoted", \\" and \\', "a\r\nb\rc\n", "\t x \n\n", "", "N/A", None, '"', "\\", "é, \u2028;", "'", "#x", "a\\\"\"b"]


def test_files_keep_every_character(spark, scratch):
    def row(set_id, concept, name, model, score, comment, parsed=True):
        known = {"concept_set_id": set_id, "concept_id": concept, "concept_name": name, "llm_model": model}
        known |= {"relevance_score": score, "commentary": comment, "parse_success": parsed}
        return tuple(known.get(c) for c in RESULT_SCHEMA.fieldNames())

    made = [row(i % 3, i, text, "m", "4", text) for i, text in enumerate(TEXTS)]
    made += [row(7, 1, "b", "x", "2", "later"), row(7, 1, "a", "x", "5", "first"), row(7, 1, "a", "w", "*3*", "first")]
    made += [row(7, 1, "a", "v", "4", None, False), row(7, None, None, None, "1", "N/A"), row(None, 2, "n", "m", "9", "")]
    rows = review_sheet_rows(spark.createDataFrame(made + made[:5], RESULT_SCHEMA))
    folder = os.path.join(scratch, "sheets")
    write_sheets(rows, folder)
    back = read_sheets(spark, folder, ", ".join(f"{n} {t}" for n, t in rows.dtypes)).collect()
    found = {(r.concept_set_id, r.concept_id): tuple(r)[2:] for r in back}
    expected = {
        (i % 3, i): (text or "", "include", "m: 4", "" if text in (None, "N/A") else text) for i, text in enumerate(TEXTS)
    }
    expected[7, 1] = ("a", "undecided", "w: 3; x: 5", "first\nlater")
    expected[7, None] = ("", "exclude", ": 1", "")
    expected[None, 2] = ("n", "undecided", "", "")
    assert found == expected and len(back) == len(expected)

    files = glob.glob(f"{folder}/set=*/*.csv")
    assert len(files) == 5 == len(glob.glob(f"{folder}/set=*"))
    lines = {}
    for path in files:
        with open(path, encoding="utf-8", newline="") as file:
            for line in csv.DictReader(file):
                lines[line["concept_set_id"], line["concept_id"]] = line["comments"]
    assert lines == {tuple("" if k is None else str(k) for k in key): value[3] for key, value in expected.items()}
