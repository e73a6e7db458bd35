"""Folder and tag naming conventions shared by the lake and its sources.

Files land in Delivered. Intake routes each file to PendingSelection or Rejected, promotion moves it to
PendingValidations, and validation writes its records to Validated or Rejected.
"""

LAKE = "DataLakeV1"
HUB = f"{LAKE}/ArrivalHub"

DELIVERED = "Delivered"
PENDING_SELECTION = "PendingSelection"
PENDING_VALIDATIONS = "PendingValidations"
VALIDATED = "Validated"
REJECTED = "Rejected"
STAGING_ZONES = (DELIVERED, PENDING_SELECTION, PENDING_VALIDATIONS)

LANDING_MARKER = "/ArrivalHub/Delivered/"
PLACEHOLDER_MARKER = "PlaceHolder"
ACCEPTED_EXTENSION = ".json"
UNKNOWN_SOURCE = "Unknown"

STATUS_TAG = "ProcessStatus"
INVALID_PATH = "InvalidPath"
MANDATORY_TAGS = ("App", "CC", "Env", "Org")
