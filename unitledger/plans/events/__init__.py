"""Events that let the revenue system release deferred revenue: registrations, cash and deliveries."""
