"""Schema definitions for the input tables."""

REGIONS = (
    "Africa",
    "Asia",
    "Central America and Caribbean",
    "European Union",
    "Middle East",
    "North America",
    "Oceania",
    "Rest of Europe",
    "South America",
)

TARGET = "life_expectancy"

# The columns of a country-year record, in file order, with their SQL types.
DATA_COLUMNS = {
    "country": "string",
    "region": "string",
    "year": "int",
    "infant_deaths": "double",
    "under_five_deaths": "double",
    "adult_mortality": "double",
    "alcohol_consumption": "double",
    "hepatitis_b": "int",
    "measles": "int",
    "bmi": "double",
    "polio": "int",
    "diphtheria": "int",
    "incidents_hiv": "double",
    "gdp_per_capita": "int",
    "population_mln": "double",
    "thinness_ten_nineteen_years": "double",
    "thinness_five_nine_years": "double",
    "schooling": "double",
    "economy_status_developed": "int",
    "economy_status_developing": "int",
    "life_expectancy": "double",
}

NUMERIC_COLUMNS = tuple(
    column for column, dtype in DATA_COLUMNS.items() if dtype != "string"
)
NUMERIC_INPUTS = tuple(column for column in NUMERIC_COLUMNS if column != TARGET)
ECONOMY_FLAGS = ("economy_status_developed", "economy_status_developing")
INDICATORS = tuple(
    column for column in NUMERIC_INPUTS if column not in ("year", *ECONOMY_FLAGS)
)

# Non-health inputs, and the health measures that may be shared as bands.
BASIC_INPUTS = ("year", *ECONOMY_FLAGS, "population_mln", "gdp_per_capita", "schooling")
SENSITIVE_MEASURES = ("adult_mortality", "under_five_deaths", "incidents_hiv")

# Request fields other than region, year and economy status.
NUMERIC_FORM_FIELDS = (
    "population_mln",
    "gdp_per_capita",
    "schooling",
    "infant_deaths",
    "under_five_deaths",
    "adult_mortality",
    "alcohol_consumption",
    "bmi",
    "incidents_hiv",
)
BAND_FORM_FIELDS = tuple(f"{measure}_band" for measure in SENSITIVE_MEASURES)
REQUEST_FIELDS = (
    "region",
    "year",
    "economy_status_developing",
    *NUMERIC_FORM_FIELDS,
    *BAND_FORM_FIELDS,
)

TABLES = {
    "country_years": {
        "record_id": "bigint",
        **DATA_COLUMNS,
        "received_at": "timestamp_ntz",
    },
    "csv_uploads": {
        "file_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "console_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        **dict.fromkeys(
            ("country", "consent", "share_ranges", *REQUEST_FIELDS), "string"
        ),
    },
    "form_submissions": {
        "submission_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "consent": "string",
        "share_ranges": "string",
        "year": "int",
        "economy_status": "string",
        "region": "string",
        **dict.fromkeys(NUMERIC_FORM_FIELDS, "double"),
        **dict.fromkeys(BAND_FORM_FIELDS, "int"),
    },
    "model_specs": {
        "spec_name": "string",
        "source_column": "string",
        "term_kind": "string",
        "bands": "int",
    },
    "featured_countries": {"country": "string", "added_on": "date"},
}
