SELECT * FROM $yearly_means
