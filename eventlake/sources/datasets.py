"""The three raw datasets of the storm archive and their CSV columns.

Column lists give the order loaded tables are presented in; files may hold
the columns in any order, in any case, and with some missing or extra.
"""

from __future__ import annotations

from eventlake.operators.staging import DETAILS_COLUMNS

# Raw details columns in the archive's documented order; republished files add DATA_REVISION.
DETAILS_RAW = [raw for _, raw, _ in DETAILS_COLUMNS] + ["DATA_REVISION"]
# Raw fatality columns in the archive's documented order.
FATALITIES_RAW = ["FAT_YEARMONTH", "FAT_DAY", "FAT_TIME", "FATALITY_ID", "EVENT_ID", "FATALITY_TYPE",
                  "FATALITY_DATE", "FATALITY_AGE", "FATALITY_SEX", "FATALITY_LOCATION", "EVENT_YEARMONTH"]
# Raw location columns in the archive's documented order.
LOCATIONS_RAW = ["YEARMONTH", "EPISODE_ID", "EVENT_ID", "LOCATION_INDEX", "RANGE", "AZIMUTH", "LOCATION",
                 "LATITUDE", "LONGITUDE", "LAT2", "LON2"]

RAW_COLUMNS = {"details": DETAILS_RAW, "fatalities": FATALITIES_RAW, "locations": LOCATIONS_RAW}
