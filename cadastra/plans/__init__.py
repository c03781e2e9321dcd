"""Jobs of the catalog, crosswalk, dictionary and extract work, as DataFrame plans."""
