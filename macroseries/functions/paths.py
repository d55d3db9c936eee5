"""Parts of bronze object paths: ``bronze/<series>/<series>_<yyyy-MM-dd>.json``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed snapshot path: the bronze root, the series folder, and a file named
# after the series and the landing run date.
SNAPSHOT_PATH = r"^bronze/([^/]+)/([^/]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"


def series_folder(path: Column) -> Column:
    """The middle folder of a three-part path, compared exactly; else null."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) == 3, F.element_at(parts, 2))


def file_name_date(path: Column) -> Column:
    """The ``yyyy-MM-dd`` date at the end of the file name, when there is one."""
    text = F.regexp_extract(path, r"_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def file_run_date(path: Column) -> Column:
    """Run date of a well-formed snapshot path whose file repeats its folder."""
    folder = F.regexp_extract(path, SNAPSHOT_PATH, 1)
    stem = F.regexp_extract(path, SNAPSHOT_PATH, 2)
    well_formed = path.rlike(SNAPSHOT_PATH) & (folder == stem)
    return F.when(well_formed, file_name_date(path))


def snapshot_path(series_code: Column, run_date: Column, root: str = "bronze") -> Column:
    """Bronze path of a series' snapshot for one landing run."""
    return F.format_string(
        f"{root}/%s/%s_%s.json", series_code, series_code, F.date_format(run_date, "yyyy-MM-dd")
    )
