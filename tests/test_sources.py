"""Reading the delivered files: all-text CSV extracts and spreadsheet workbooks."""

from __future__ import annotations

import os

import pytest

from chargevol.layouts import CDM_MASTER_COLUMNS, CHARGE_COLUMNS, SLOT_COLUMNS
from chargevol.sources.extracts import (
    complete_periods, period_files, read_charge_extract, read_original_csv, read_period_extract, read_text_csv,
)
from chargevol.sources.workbooks import (
    decode_first_sheet,
    read_mapping_workbooks,
    read_typed_cdm,
    read_workbook_table,
)
from tests.xlsx import workbook_bytes, write_workbook


def write(path: str, text: str) -> str:
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_empty_field_and_na_token(spark, work_dir):
    # Made-up extract rows: an empty field, a quoted empty field, the NA token,
    # a padded NA, doubled quotes and a line break inside quotes.
    write(
        os.path.join(work_dir, "a.csv"),
        'a,b,c\n"x",,NA\n"",""," NA "\n"q""r","line\r\nbreak","007"\n',
    )
    rows = read_text_csv(spark, work_dir, ["a", "b", "c"]).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("x", "", None), ("", "", " NA "), ('q"r', "line\r\nbreak", "007")], key=str
    )


def test_header_with_wrong_width_is_rejected(spark, work_dir):
    write(os.path.join(work_dir, "good.csv"), "a,b\n1,2\n")
    write(os.path.join(work_dir, "bad.csv"), "a,b,c\n1,2,3\n")
    with pytest.raises(Exception):
        read_text_csv(spark, work_dir, ["a", "b"]).collect()


def test_charge_extract_reads_all_files_as_text(spark, work_dir):
    header = ",".join(CHARGE_COLUMNS)
    row = ",".join(["0001"] * 21)
    for i in range(3):
        write(os.path.join(work_dir, f"part{i}.csv"), f"{header}\n{row}\n")
    df = read_charge_extract(spark, work_dir)
    assert df.columns == list(CHARGE_COLUMNS)
    assert df.count() == 3
    assert df.first()["charge_1"] == "0001"


def test_period_extract_reads_only_its_files(spark, work_dir):
    header = ",".join(CHARGE_COLUMNS)
    for label, date in (("JAN2026", "2025-12-30"), ("DEC2025", "2025-12-01")):
        values = ["x"] * 21
        values[3] = date
        write(os.path.join(work_dir, f"CHARGES_{label}.csv"), f"{header}\n{','.join(values)}\n")
    rows = read_period_extract(spark, work_dir, "JAN2026").collect()
    assert [(r.date, r.period_label) for r in rows] == [("2025-12-30", "JAN2026")]


def test_decoder_reads_first_sheet_sparse_cells_and_numbers():
    content = workbook_bytes(
        [["code", "name", "price"], ["007", None, 12], [" 8 ", "b\r", 1.5]],
        second_sheet=[["other"], ["ignored"]],
    )
    rows = decode_first_sheet(content)
    assert rows == [["code", "name", "price"], ["007", None, "12"], [" 8 ", "b\r", "1.5"]]


def test_workbook_table_trims_and_blanks(spark, work_dir):
    header = list(CDM_MASTER_COLUMNS)
    write_workbook(
        os.path.join(work_dir, "one.xlsx"),
        [header, [" 100 ", "head", "10", "   ", "x", "1.50", "A", "2021-02-30"]],
    )
    write_workbook(
        os.path.join(work_dir, "two.xlsx"),
        [header, ["0200", "brain", None, "70551", "x", "abc", "I", "2021-01-31"]],
    )
    text = {r.charge_code: r for r in read_workbook_table(spark, work_dir, CDM_MASTER_COLUMNS).collect()}
    assert set(text) == {"100", "0200"}
    assert text["100"].general_cpt4_code is None
    typed = {r.charge_code: r for r in read_typed_cdm(spark, work_dir).collect()}
    assert typed["100"].unit_price == 1.5 and typed["100"].effective_date is None
    assert typed["0200"].unit_price is None and str(typed["0200"].effective_date) == "2021-01-31"


def test_mapping_workbooks_become_key_value_rows(spark, work_dir):
    write_workbook(os.path.join(work_dir, "pat_map.xlsx"), [["Code", "IP or OP"], ["I", "IP"], [None, "OP"]])
    write_workbook(os.path.join(work_dir, "dept_map.xlsx"), [["Dept", "Name"], ["10 ", " CT"]])
    rows = sorted(
        (tuple(r) for r in read_mapping_workbooks(spark, work_dir).collect()), key=str
    )
    assert rows == sorted(
        [("pat_map", "I", "IP"), ("pat_map", None, "OP"), ("dept_map", "10", "CT")], key=str
    )


def test_blank_rows_inside_data_stay_and_trailing_ones_go(spark, work_dir):
    write_workbook(
        os.path.join(work_dir, "pat_map.xlsx"),
        [["code", "ip_or_op"], ["I", "IP"], [None, None], ["O", "OP"], [None, None]],
    )
    rows = read_mapping_workbooks(spark, work_dir).collect()
    assert sorted((tuple(r) for r in rows), key=str) == sorted(
        [("pat_map", "I", "IP"), ("pat_map", None, None), ("pat_map", "O", "OP")], key=str
    )


def test_split_mode_reads_files_without_line_breaks(spark, work_dir):
    from chargevol.sources.files import BatchFiles, FileTables

    header = ",".join(CHARGE_COLUMNS)
    rows = "\n".join(",".join([f'"{i:04d}"'] * 21) for i in range(500))
    write(os.path.join(work_dir, "big.csv"), f"{header}\n{rows}\n")
    whole = FileTables(spark, BatchFiles(charge_extract=work_dir)).charge_detail
    split = FileTables(spark, BatchFiles(charge_extract=work_dir, multi_line=False)).charge_detail
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))
    assert split.count() == 500


def _charge_csv(path, header, value):
    path.write_bytes((",".join(header) + "\n" + ",".join([f'"{value}"'] * len(header)) + "\n").encode())
    return str(path)


@pytest.mark.parametrize("change", ["wide", "narrow", "swapped"])
def test_split_reading_checks_the_header_of_pruned_reads(spark, tmp_path, change):
    header = list(CHARGE_COLUMNS)
    if change == "wide":
        header.append("extra")
    elif change == "narrow":
        header.pop()
    else:
        header[9], header[10] = header[10], header[9]
    extract = read_charge_extract(spark, _charge_csv(tmp_path / "x.csv", header, "1"), multi_line=False)
    with pytest.raises(Exception):
        extract.groupBy("charge_1").count().collect()


def test_split_reading_keeps_a_carriage_return_in_quotes(spark, tmp_path):
    path = _charge_csv(tmp_path / "x.csv", CHARGE_COLUMNS, "100\r")
    rows = read_charge_extract(spark, path, multi_line=False).select("charge_1").collect()
    assert [r.charge_1 for r in rows] == ["100\r"]


# Made-up extracts with the headers of the delivering system.
NAMES = {"mrn": "MRN", "pat_type": " Pat Type ", "acc": "ACC", "charge_mod_1": "Charge Mod 1"}


def delivered(columns, unnamed=None, ends="\r\n", **values):
    header = [f'"{NAMES.get(c, c)}"' if c not in SLOT_COLUMNS or unnamed is None else unnamed for c in columns]
    return "".join(",".join(line) + ends for line in (header, [f'"{values.get(c, c)}"' for c in columns]))


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("ends", ["\n", "\r\n"])
@pytest.mark.parametrize("unnamed", [None, "Chg"])
def test_original_headers_are_matched_by_name_and_slots_by_position(spark, tmp_path, multi_line, ends, unnamed):
    swapped = [*CHARGE_COLUMNS[1:3], CHARGE_COLUMNS[0], *CHARGE_COLUMNS[3:], "further"]
    (tmp_path / "x.csv").write_bytes(delivered(swapped, unnamed, ends, charge_mod_4="26\r").encode())
    rows = read_original_csv(spark, str(tmp_path), CHARGE_COLUMNS, SLOT_COLUMNS, multi_line).collect()
    assert [tuple(r) for r in rows] == [(*CHARGE_COLUMNS[:-1], "26\r")]


def test_original_extracts_lacking_columns_or_mixing_headers_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text(delivered([c for c in CHARGE_COLUMNS if c != "acc"]))
    with pytest.raises(ValueError, match=r"lacks the columns \['acc'"):
        read_original_csv(spark, str(tmp_path), CHARGE_COLUMNS, SLOT_COLUMNS)
    (tmp_path / "a.csv").write_text(delivered(CHARGE_COLUMNS, "Chg"))
    (tmp_path / "b.csv").write_text(delivered(CHARGE_COLUMNS, "Chg"))
    with pytest.raises(ValueError, match="repeats names"):
        read_original_csv(spark, str(tmp_path), CHARGE_COLUMNS, SLOT_COLUMNS)


def test_periods_are_found_by_the_sites_own_file_names(spark, tmp_path):
    names = ("RM_DETAIL_{label}.csv", "OR Diagnostic/RM_OR Diagnostic_{label}.csv")
    (tmp_path / "OR Diagnostic").mkdir()
    for file in ("RM_DETAIL_JAN2026.csv", "RM_DETAIL_FEB2026.csv", "OR Diagnostic/RM_OR Diagnostic_JAN2026.csv", "RM_DETAIL_x.csv"):
        (tmp_path / file).write_text("")
    assert complete_periods(spark, str(tmp_path), names) == ["JAN2026"]
    assert period_files(spark, str(tmp_path), "JAN2026", names)[1].endswith("/OR Diagnostic/RM_OR Diagnostic_JAN2026.csv")
    with pytest.raises(FileNotFoundError, match="RM_OR Diagnostic_FEB2026"):
        period_files(spark, str(tmp_path), "FEB2026", names)
