"""Upload readers and exports, checked by hand-made files and round trips."""

import datetime as dt
import io
import zipfile

import pytest
from tablero.sources.storage import TableExistsError, TableStore

FILES_DDL = "file_id bigint, dataset string, file_name string, formato string, contenido binary"


def _files(spark, items):
    return spark.createDataFrame([(i, "ds", name, fmt, bytearray(data))
                                  for i, (name, fmt, data) in enumerate(items)], FILES_DDL)


def _xlsx() -> bytes:
    # A made-up two-sheet workbook: shared and inline strings, a date serial, a missing cell.
    parts = {
        "[Content_Types].xml": "<Types/>",
        "xl/workbook.xml": ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                            '<sheets><sheet name="Ventas" sheetId="1" r:id="rId1"/>'
                            '<sheet name="Notas" sheetId="2" r:id="rId2"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>'),
        "xl/sharedStrings.xml": ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                                 '<si><t>fecha</t></si><si><t>producto</t></si><si><t>cantidad</t></si>'
                                 '<si><t>Té</t></si></sst>'),
        "xl/styles.xml": ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                          '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'),
        "xl/worksheets/sheet1.xml": (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2" s="1"><v>45292</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>12.5</v></c></row>'
            '<row r="3"><c r="A3" s="1"><v>45293</v></c><c r="B3" t="inlineStr"><is><t>Pan</t></is></c></row>'
            '</sheetData></worksheet>'),
        "xl/worksheets/sheet2.xml": (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            '<row r="1"><c r="A1" t="inlineStr"><is><t>otra</t></is></c></row></sheetData></worksheet>'),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for k, v in parts.items():
            zf.writestr(k, v)
    return buf.getvalue()


PG_DUMP = """-- made-up dump for the test
SET client_encoding = 'UTF8';
CREATE TABLE public.ventas (id SERIAL PRIMARY KEY, producto TEXT, precio NUMERIC(10,2), fecha DATE);
INSERT INTO public.ventas (producto, precio, fecha) VALUES ('Grant; ''x''', 1.50, '2024-01-01'),
-- between tuples
('b', NULL, NULL);
GRANT SELECT ON ventas TO lector;
CREATE TABLE ventas (id SERIAL, producto TEXT, precio NUMERIC(10,2), fecha DATE);
INSERT INTO ventas (producto, precio, fecha) VALUES ('c', 2, '2024-01-03');
CREATE VIEW v AS SELECT 1;
"""

MYSQL_DUMP = """/*!40101 SET NAMES utf8mb4 */;
DROP TABLE IF EXISTS `pedidos`;
CREATE TABLE `tienda`.`pedidos` (
  `id` INT(11) UNSIGNED NOT NULL AUTO_INCREMENT,
  `cliente` VARCHAR(80) DEFAULT NULL,
  `pagado` TINYINT(1) DEFAULT 0,
  `estado` ENUM('a','b') DEFAULT 'a',
  `ref` BIGINT UNSIGNED,
  PRIMARY KEY (`id`), KEY `k` (`cliente`)
) ENGINE=InnoDB;
LOCK TABLES `pedidos` WRITE;
INSERT INTO `pedidos` (`cliente`, `pagado`, `estado`, `ref`) VALUES ('O\\'Neil \\\\ x',1,'b',18446744073709551615),('Ana',0,'a',NULL);
UNLOCK TABLES;
"""


def test_store_new_and_replace(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/store")
    a = spark.createDataFrame([(1,)], "x int")
    store.save_new(a, "t")
    with pytest.raises(TableExistsError):
        store.save_new(a, "t")
    store.replace(spark.createDataFrame([(2,), (3,)], "x int"), "t")
    assert sorted(r["x"] for r in store.read("t").collect()) == [2, 3]
