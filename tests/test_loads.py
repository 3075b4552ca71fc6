"""Loads that stop and start again, and tables that grow by batches."""

import io
import os
import zipfile

import pytest
from facturo.sources import batches
from facturo.sources.tables import read_table

HEADER = ["Fecha", "Tipo", "Punto de Venta", "Número Desde", "Nro. Doc. Receptor",
          "Denominación Receptor", "Imp. Total"]


def write_workbook(path, rows):
    """A workbook with text cells only (made up for the test)."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet = "".join(
        f'<row r="{r}">' + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in cells) + "</row>"
        for r, cells in enumerate(rows, 1))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                       '<sheet name="a" sheetId="1" r:id="x"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="x" Type="t" Target="worksheets/one.xml"/></Relationships>')
        zf.writestr("xl/worksheets/one.xml",
                    f'<worksheet xmlns="{main}"><sheetData>{sheet}</sheetData></worksheet>')
    with open(path, "wb") as fh:
        fh.write(packed.getvalue())


@pytest.fixture
def files(scratch):
    """Made-up exports: one good file, one without a header, one that is no workbook."""
    folder, quotes = os.path.join(scratch, "exports"), os.path.join(scratch, "rates.csv")
    os.mkdir(folder)
    rows = [["05/03/2024", "Factura A", 1, i, 20, name, "1.000,50"]
            for i, name in enumerate(["ACEROS DEL SUR SA", "ACEROS DEL SUR S.A", "PANADERIA LUZ", "PANADERIA LUZ"])]
    write_workbook(os.path.join(folder, "good.xlsx"), [["title"], HEADER, *rows, ["x"] * 7])
    write_workbook(os.path.join(folder, "plain.xlsx"), [["a", "b"], ["c", "d"]])
    with open(os.path.join(folder, "broken.xlsx"), "w") as fh:
        fh.write("no workbook")
    with open(quotes, "w") as fh:
        fh.write("quote_date,rate\n2024-03-01,800\n2024-03-29,850.5\n")
    return folder, quotes, os.path.join(scratch, "store")


def stored_files(folder):
    return {(os.path.join(d, f), os.stat(os.path.join(d, f)).st_mtime_ns)
            for d, _, names in os.walk(folder) for f in names}


def test_a_batch_is_not_visible_before_it_is_complete(spark, root_small, scratch, monkeypatch):
    docs = read_table(spark, root_small, "fiscal_docs").limit(5)
    folder = os.path.join(scratch, "t")
    batches.add_batch(docs, folder, "one")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(batches, "_add_line", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            batches.add_batch(docs, folder, "two")
    assert batches.read_batches(spark, folder, "fiscal_docs").count() == 5
    batches.add_batch(docs, folder, "two")
    assert batches.read_batches(spark, folder, "fiscal_docs").count() == 10
