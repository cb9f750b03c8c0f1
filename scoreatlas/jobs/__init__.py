"""End-to-end jobs from input folders to published outputs."""
