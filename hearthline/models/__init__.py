"""Models trained on sales data: neighborhood clustering, price indexes and predictive models."""
