"""Transformations of FHIR bundles and resources."""
