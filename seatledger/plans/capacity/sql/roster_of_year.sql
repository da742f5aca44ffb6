SELECT * FROM ${whole_roster} WHERE year = '26-27'
