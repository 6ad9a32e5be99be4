"""Pure transformations for the sales model: cleansing, silver tables, star schema and reports."""
