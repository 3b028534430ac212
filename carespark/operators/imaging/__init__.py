"""Transformations of image files and of the image catalog."""
