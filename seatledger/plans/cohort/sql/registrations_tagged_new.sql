SELECT *, 'new' AS new_or_returning FROM registrations
