"""The CRM/ERP sales warehouse: builds, reports and quality checks."""
