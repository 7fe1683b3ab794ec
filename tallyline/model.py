"""Column names shared by the case-count tables."""

METRICS = ("confirmed", "deaths", "recovered")
TOTALS = tuple(f"{metric}_total" for metric in METRICS)
DAILIES = tuple(f"{metric}_daily" for metric in METRICS)

TIME = "observation_date"
PLACE = ("province_state", "country_region")
POINT = ("latitude", "longitude")

SERIES_KEY = (*PLACE, TIME)
FACT_KEY = ("loc_id", TIME)

# Version columns for reports with the same series key; the highest value is the latest report.
REPORT_VERSION = ("file_date", "report_id")
