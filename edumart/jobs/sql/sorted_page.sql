SELECT * EXCLUDE (page) FROM ($sorted_paged_export) WHERE page = 2
