SELECT Name, City FROM airports WHERE Country = 'Varnesia'
