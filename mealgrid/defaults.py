"""Default dates for job parameters.

Jobs never read the system clock, so every run is reproducible. Scheduled runs pass explicit dates.
"""

from datetime import date, datetime

# A Wednesday on which monthly menus are created, and the following Thursday, when orders are placed.
CREATE_DATE = date(2023, 4, 26)
RUN_DATE = date(2023, 4, 27)

# The Monday on which those orders are listed, and the cutover from which the daily cycle generates its own sheets.
LIST_DATE = date(2023, 5, 1)
CYCLE_CUTOVER = datetime(2023, 4, 17)

# Cutovers between the initial load and the incremental loads of merged tables.
SHEET_CUTOVER = datetime(2023, 3, 1)
FORM_CUTOVER = datetime(2023, 3, 2, 12)

# The first week of the demand forecast, and the target week for the other models.
FORECAST_START_DATE = date(2023, 4, 3)
TARGET_WEEK = date(2023, 4, 24)

# The word role model is trained on scans uploaded before this cutover and applied to later ones.
SCAN_CUTOVER = datetime(2023, 3, 1)
