"""The incident fact schema: export headers, column names and declared types.

The bulk export and the change feed describe the same 66 fields. The export names them
with human headers, the feed and the fact table with snake-case names. Each field has a
declared type tag; ``number`` becomes an unbounded-looking decimal, ``calendar_date`` a
wall-clock timestamp without zone, and ``text`` and ``point`` stay strings (the point is
never interpreted).
"""

from __future__ import annotations

from pyspark.sql import types as T

# (export header, fact column, declared type tag) for the 66 fields, in export order.
# The misspellings "Sytem" and "Perfomance" are the source's own column names.
INCIDENT_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("Incident Number", "incident_number", "text"),
    ("Exposure Number", "exposure_number", "number"),
    ("ID", "id", "text"),
    ("Address", "address", "text"),
    ("Incident Date", "incident_date", "calendar_date"),
    ("Call Number", "call_number", "text"),
    ("Alarm DtTm", "alarm_dttm", "calendar_date"),
    ("Arrival DtTm", "arrival_dttm", "calendar_date"),
    ("Close DtTm", "close_dttm", "calendar_date"),
    ("City", "city", "text"),
    ("zipcode", "zipcode", "text"),
    ("Battalion", "battalion", "text"),
    ("Station Area", "station_area", "text"),
    ("Box", "box", "text"),
    ("Suppression Units", "suppression_units", "number"),
    ("Suppression Personnel", "suppression_personnel", "number"),
    ("EMS Units", "ems_units", "number"),
    ("EMS Personnel", "ems_personnel", "number"),
    ("Other Units", "other_units", "number"),
    ("Other Personnel", "other_personnel", "number"),
    ("First Unit On Scene", "first_unit_on_scene", "text"),
    ("Estimated Property Loss", "estimated_property_loss", "number"),
    ("Estimated Contents Loss", "estimated_contents_loss", "number"),
    ("Fire Fatalities", "fire_fatalities", "number"),
    ("Fire Injuries", "fire_injuries", "number"),
    ("Civilian Fatalities", "civilian_fatalities", "number"),
    ("Civilian Injuries", "civilian_injuries", "number"),
    ("Number of Alarms", "number_of_alarms", "number"),
    ("Primary Situation", "primary_situation", "text"),
    ("Mutual Aid", "mutual_aid", "text"),
    ("Action Taken Primary", "action_taken_primary", "text"),
    ("Action Taken Secondary", "action_taken_secondary", "text"),
    ("Action Taken Other", "action_taken_other", "text"),
    ("Detector Alerted Occupants", "detector_alerted_occupants", "text"),
    ("Property Use", "property_use", "text"),
    ("Area of Fire Origin", "area_of_fire_origin", "text"),
    ("Ignition Cause", "ignition_cause", "text"),
    ("Ignition Factor Primary", "ignition_factor_primary", "text"),
    ("Ignition Factor Secondary", "ignition_factor_secondary", "text"),
    ("Heat Source", "heat_source", "text"),
    ("Item First Ignited", "item_first_ignited", "text"),
    ("Human Factors Associated with Ignition", "human_factors_associated_with_ignition", "text"),
    ("Structure Type", "structure_type", "text"),
    ("Structure Status", "structure_status", "text"),
    ("Floor of Fire Origin", "floor_of_fire_origin", "number"),
    ("Fire Spread", "fire_spread", "text"),
    ("No Flame Spread", "no_flame_spread", "text"),
    ("Number of floors with minimum damage", "number_of_floors_with_minimum_damage", "number"),
    ("Number of floors with significant damage", "number_of_floors_with_significant_damage", "number"),
    ("Number of floors with heavy damage", "number_of_floors_with_heavy_damage", "number"),
    ("Number of floors with extreme damage", "number_of_floors_with_extreme_damage", "number"),
    ("Detectors Present", "detectors_present", "text"),
    ("Detector Type", "detector_type", "text"),
    ("Detector Operation", "detector_operation", "text"),
    ("Detector Effectiveness", "detector_effectiveness", "text"),
    ("Detector Failure Reason", "detector_failure_reason", "text"),
    ("Automatic Extinguishing System Present", "automatic_extinguishing_system_present", "text"),
    ("Automatic Extinguishing Sytem Type", "automatic_extinguishing_sytem_type", "text"),
    ("Automatic Extinguishing Sytem Perfomance", "automatic_extinguishing_sytem_perfomance", "text"),
    ("Automatic Extinguishing Sytem Failure Reason", "automatic_extinguishing_sytem_failure_reason", "text"),
    ("Number of Sprinkler Heads Operating", "number_of_sprinkler_heads_operating", "number"),
    ("Supervisor District", "supervisor_district", "text"),
    ("neighborhood_district", "neighborhood_district", "text"),
    ("point", "point", "point"),
    ("data_as_of", "data_as_of", "calendar_date"),
    ("data_loaded_at", "data_loaded_at", "calendar_date"),
)

KEY = "id"
DATE_COLUMN = "incident_date"
AREA_DIMENSIONS: tuple[str, ...] = ("battalion", "neighborhood_district", "supervisor_district")
CHANGE_TIME_COLUMN = "data_as_of"

# Decimal used for the ``number`` tag: the widest Spark decimal, nine places after the point.
NUMBER_TYPE = T.DecimalType(38, 9)

HEADER_TO_COLUMN: dict[str, str] = {header: column for header, column, _ in INCIDENT_FIELDS}
COLUMN_TAGS: dict[str, str] = {column: tag for _, column, tag in INCIDENT_FIELDS}
FACT_COLUMNS: tuple[str, ...] = tuple(column for _, column, _ in INCIDENT_FIELDS)


def spark_type(tag: str, number_type: T.DataType = NUMBER_TYPE) -> T.DataType:
    """Spark type for a declared type tag; unknown tags are text."""
    if tag == "number":
        return number_type
    if tag == "calendar_date":
        return T.TimestampNTZType()
    return T.StringType()


def fact_types(overrides: dict[str, T.DataType] | None = None) -> dict[str, T.DataType]:
    """Column name -> Spark type for the fact table, with optional per-column overrides."""
    types = {column: spark_type(tag) for column, tag in COLUMN_TAGS.items()}
    types.update(overrides or {})
    return types


def fact_schema(overrides: dict[str, T.DataType] | None = None) -> T.StructType:
    """The typed fact table as a ``StructType``, in export order."""
    return T.StructType([T.StructField(c, t, True) for c, t in fact_types(overrides).items()])


def typed_columns(types: dict[str, T.DataType]) -> list[str]:
    """Columns whose declared type is not text (the ones a cast can fail on)."""
    return [c for c, t in types.items() if not isinstance(t, T.StringType)]
