"""Named constants for the standard DICOM tags used by the library."""

TRANSFER_SYNTAX = "00020010"

CHARACTER_SET = "00080005"
IMAGE_TYPE = "00080008"
SOP_CLASS_UID = "00080016"
SOP_INSTANCE_UID = "00080018"
STUDY_DATE = "00080020"
SERIES_DATE = "00080021"
CONTENT_DATE = "00080023"
STUDY_TIME = "00080030"
CONTENT_TIME = "00080033"
ACCESSION_NUMBER = "00080050"
MODALITY = "00080060"
INSTITUTION = "00080080"
PHYSICIAN_NAME = "00080090"
CODE_MEANING = "00080104"
STUDY_DESCRIPTION = "00081030"
SERIES_DESCRIPTION = "0008103E"
REFERENCED_SERIES = "00081115"
ANATOMIC_REGION = "00082218"

PATIENT_NAME = "00100010"
PATIENT_ID = "00100020"
BIRTH_DATE = "00100030"

SLICE_THICKNESS = "00180050"

STUDY_UID = "0020000D"
SERIES_UID = "0020000E"
INSTANCE_NUMBER = "00200013"

SAMPLES_PER_PIXEL = "00280002"
PLANAR_CONFIGURATION = "00280006"
FRAME_COUNT = "00280008"
ROWS = "00280010"
COLUMNS = "00280011"
PIXEL_SPACING = "00280030"
BITS_ALLOCATED = "00280100"
PIXEL_REPRESENTATION = "00280103"

PROJECTION = "00540220"
PIXEL_DATA = "7FE00010"
