"""Entity resolution for companies, locations and skills, and reports built on the resolved names."""
