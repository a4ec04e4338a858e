"""Lazy DataFrame transformations for cleaning, resampling, joining and filling. None of them write data."""
