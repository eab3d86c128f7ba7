"""Column expressions: path parsing, date parsing and export-body decoding."""

from kitpulse.functions.dates import (
    epoch_to_local,
    epoch_to_utc_ntz,
    epoch_to_utc_date,
    parse_day_first,
    parse_iso_date,
)
from kitpulse.functions.paths import (
    base_name,
    device_id_from_path,
    first_iso_date,
    folder_date_from_path,
    sensor_family,
)
