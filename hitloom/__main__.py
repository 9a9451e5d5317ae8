from hitloom.cli import main

main()
