SELECT * FROM cleaned_export
